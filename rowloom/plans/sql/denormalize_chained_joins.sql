SELECT pessoa_id, pessoa_nome, pessoa_score, score1_score1, score1_model,
       c.id AS city_id, c.name AS city_name, c.state AS city_state, c.population AS city_population
FROM pairs JOIN city_records c ON c.id = pairs.city
