-- uses: fill_days
WITH steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, code ORDER BY day) AS step
    FROM fill_days
), numbered AS (
    SELECT *, count(*) FILTER (step > 30) OVER (PARTITION BY patient_id, code ORDER BY day) episode
    FROM steps
)
SELECT patient_id, code, min(day) AS episode_start, max(day) AS episode_end,
    count(DISTINCT id) AS fills, count(DISTINCT day) AS covered_days
FROM numbered
GROUP BY patient_id, code, episode
