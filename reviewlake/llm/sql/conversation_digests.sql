-- The length counts the default template's marks, and a backslash for each thing it escapes.
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place,
        '\\|</?s>|\[(/?SYS|/?INST|/?ROLE|REPLY|TEXT|MORE)\]' AS escaped
    FROM filled
), sized AS (
    SELECT *,
        lag(role) OVER (PARTITION BY conv_id, (place - 1) // 512 ORDER BY place) AS role_before,
        length(text) + len(regexp_extract_all(text, escaped)) + if(role_before IS NULL, 3, 0) + CASE
            WHEN role = role_before THEN length('[MORE]')
            WHEN role = 'system' THEN length('[SYS][/SYS]')
            WHEN role = 'user' THEN length('[INST][/INST]')
            WHEN role = 'assistant' THEN length('[REPLY]</s>')
            ELSE length('[ROLE][TEXT][/ROLE]' || role) + len(regexp_extract_all(role, escaped))
        END AS chars
    FROM placed
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
    sum(chars)::BIGINT AS formatted_chars
FROM sized
GROUP BY conv_id
