"""DuckDB SQL equivalent of the upload stream's final result."""

from riskloom.plans.ingestion_sql import UPLOAD_FIELDS

LATEST_UPLOADED_PAYMENTS = f"""{UPLOAD_FIELDS},
winners AS (
    SELECT * FROM judged WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY file_kind, transactionid ORDER BY delivered_at DESC, line_id DESC) = 1)
SELECT t.transactionid, t.isfraud, t.transactionamt, t.line_id AS transaction_line_id,
    i.id_01, i.deviceinfo, i.line_id AS identity_line_id
FROM winners t LEFT JOIN winners i ON i.transactionid = t.transactionid AND i.file_kind = 'identity'
WHERE t.file_kind = 'transaction'
"""
