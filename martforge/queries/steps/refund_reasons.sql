-- The refunded sales of a window, each with its reason in one spelling.
SELECT m_user_id_user,
       trunc(transaction_tgl, 'month') AS month_start,
       coalesce(nullif(lower(trim(regexp_replace(transaction_refund_reason, r'[ \t\r\n]+', ' '))), ''), 'unknown')
           AS reason,
       transaction_refund
FROM {headers}
WHERE transaction_tgl >= :window_start
  AND transaction_tgl <= :window_end
  AND status = '1'
  AND transaction_purpose IN ('5', '9')
  AND transaction_refund != 0
