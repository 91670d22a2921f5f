-- Per merchant, the transactions of a status and a minimum total whose note holds a phrase.
SELECT m_user_id_user, count(*) AS row_count, sum(transaction_total) AS total_value
FROM {headers}
WHERE status = :status
  AND transaction_total >= :minimum_total
  AND contains(transaction_catatan, :phrase)
GROUP BY m_user_id_user
