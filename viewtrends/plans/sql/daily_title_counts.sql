SELECT date_time, count(*) AS titles, CAST(sum(n_view) AS BIGINT) AS views,
       count(*) FILTER (WHERE (NOT contains(name, ':') AND NOT contains(lower(name), 'wiki') AND length(name) > 3)) AS articles,
       CAST(sum(n_view) FILTER (WHERE (NOT contains(name, ':') AND NOT contains(lower(name), 'wiki') AND length(name) > 3)) AS BIGINT) AS article_views
FROM daily_trends GROUP BY date_time
