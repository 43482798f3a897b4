-- Everything about the packed payments that does not depend on which payment lands in which chunk.
SELECT account_id, greatest(n - 2, 0) // 1000 AS chunk_no, count(*) AS child_count, account_cents
FROM (SELECT account_id, row_number() OVER account AS n,
             coalesce(sum(amount_cents) OVER account, 0)::BIGINT AS account_cents
      FROM (SELECT DISTINCT * FROM payments WHERE account_id IS NOT NULL)
      WINDOW account AS (PARTITION BY account_id))
GROUP BY ALL
