-- uses: homes_started_vs_finished
SELECT *, started_to_date - finished_to_date AS backlog,
       finished_to_date / nullif(started_to_date, 0) AS completion_share
FROM (SELECT area, sub_area, year,
             (sum(started) OVER so_far)::BIGINT AS started_to_date,
             (sum(finished) OVER so_far)::BIGINT AS finished_to_date
      FROM homes_started_vs_finished
      WHERE gap IS NOT NULL
      WINDOW so_far AS (PARTITION BY area, sub_area ORDER BY year))
