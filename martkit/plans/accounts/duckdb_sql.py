"""DuckDB reference queries over `catalog_users`, used to verify the account jobs in tests."""

_ACCOUNTS_SQL = (
    "SELECT email, CASE WHEN json_valid(doc) THEN doc END AS doc FROM catalog_users"
)

ACCESS_REVIEW = f"""
SELECT email, json_extract_string(doc, '$.name') AS user_name,
    json_extract_string(doc, '$.displayName') AS display_name,
    json_extract_string(doc, '$.isBot') AS is_bot,
    json_extract_string(doc, '$.authenticationMechanism.authType') AS auth_type
FROM ({_ACCOUNTS_SQL})"""

RESET_ADMINISTRATORS = f"""
SELECT email, json_extract_string(doc, '$.name') AS user_name,
    CASE WHEN json_type(doc, '$.authenticationMechanism.config') = 'OBJECT'
        THEN 'reset-required' END AS password_text
FROM ({_ACCOUNTS_SQL}) WHERE starts_with(email, 'admin@')"""
