"""File-based streaming jobs. Each checkpoints to shared storage and can be restarted."""
