"""The collect, process, catch-up and model jobs, and the pipeline that orchestrates them."""
