-- What jobs.balanced_shards returns for documents with distinct ids, without the checksum and the constant columns.
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents
), placed AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INTEGER AS shard FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM placed
