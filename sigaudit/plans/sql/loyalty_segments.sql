-- Activity per organization in the first quarter of 2024, loyalists from 3 verifications.
WITH a AS (
  SELECT coalesce(c.corpo_name, 'Uncategorized/Personal') AS organization, count(*) AS activity
  FROM fact_verifications f LEFT JOIN dim_corporate c ON c.corpo_key = f.corpo_key
  WHERE CAST(f.signing_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
  GROUP BY 1)
SELECT organization, activity,
       CASE WHEN activity >= 3 THEN 'Segment A (Loyalist)' ELSE 'Segment B (Regular)' END AS segment,
       CAST(row_number() OVER (ORDER BY activity DESC, organization ASC) AS INTEGER) AS rank
FROM a
