SELECT score_band, score1_band, count(*) AS pair_count, count(DISTINCT pessoa_id) AS person_count,
       count(*) / sum(count(*)) OVER (PARTITION BY score_band) AS band_share
FROM (SELECT pessoa_id, pessoa_score - (pessoa_score % 100 + 100) % 100 AS score_band,
             score1_score1 - (score1_score1 % 100 + 100) % 100 AS score1_band
      FROM pairs WHERE pessoa_score IS NOT NULL AND score1_score1 IS NOT NULL)
GROUP BY score_band, score1_band
