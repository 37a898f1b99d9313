-- Aggregates that compare the AI and non-AI salaries of a group of postings.
count(monthly_point) FILTER (ai_inflected) AS ai_n,
count(monthly_point) FILTER (NOT ai_inflected) AS non_ai_n,
median(monthly_point) FILTER (ai_inflected) AS ai_median,
median(monthly_point) FILTER (NOT ai_inflected) AS non_ai_median,
(ai_median - non_ai_median) / nullif(non_ai_median, 0) * 100 AS premium_pct
