SELECT make_timestamp(scored_at * 1000000)::DATE AS scored_day, model, count(*) AS score_count,
       sum(score1)::BIGINT AS score_sum, min(score1) AS score_min, max(score1) AS score_max
FROM (SELECT DISTINCT id, model, scored_at, score1 FROM score1_records
      WHERE id IS NOT NULL AND score1 IS NOT NULL AND scored_at BETWEEN 0 AND 9999999999)
GROUP BY ALL
