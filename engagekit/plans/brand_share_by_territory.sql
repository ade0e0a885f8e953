-- Per state, specialty and quarter: own-brand share and that of the quarter before.
WITH territory AS (
    SELECT HCP_ID, min(upper(State)) AS State,
           min(array_to_string(list_transform(string_split(lower(Specialty), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')) AS Specialty
    FROM hcp_demographics
    GROUP BY HCP_ID
),
share AS (
    SELECT State, Specialty, date_trunc('quarter', Week_Start) AS q,
           round(sum(coalesce(Our_Brand_Sales, 0)), 6) AS our_sales,
           round(sum(coalesce(Competitor_Brand_Sales, 0)), 6) AS competitor_sales,
           CASE WHEN our_sales + competitor_sales > 0 THEN our_sales / (our_sales + competitor_sales) END AS our_share
    FROM sales_weekly LEFT JOIN territory USING (HCP_ID)
    WHERE Week_Start IS NOT NULL
    GROUP BY ALL
)
SELECT a.State, a.Specialty, year(a.q) || '-Q' || quarter(a.q) AS quarter,
       a.our_sales, a.competitor_sales, a.our_share, b.our_share AS previous_share
FROM share a LEFT JOIN share b
  ON a.State IS NOT DISTINCT FROM b.State AND a.Specialty IS NOT DISTINCT FROM b.Specialty
 AND b.q = a.q - INTERVAL 3 MONTH
