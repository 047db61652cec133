-- action_values_depth_sweep: reference result in DuckDB over the tables registered as views.
WITH kept AS (
    SELECT seq, transactID, itemID, ts FROM translog
    WHERE transactID IS NOT NULL AND itemID IS NOT NULL
      AND NOT starts_with(itemID, '__') AND coalesce(transType = '-1', false)
),
pairs AS (
    SELECT transactID, seq, itemID AS antecedent,
           lead(itemID) OVER (PARTITION BY transactID ORDER BY seq) AS consequent,
           lead(ts) OVER (PARTITION BY transactID ORDER BY seq) AS next_ts
    FROM kept
),
counts AS (
    SELECT antecedent, consequent, count(*)::BIGINT AS frequency
    FROM pairs WHERE consequent IS NOT NULL AND antecedent <> consequent
    GROUP BY antecedent, consequent
),
edges AS (
    SELECT antecedent, consequent,
           frequency::DOUBLE / (sum(frequency) OVER (PARTITION BY antecedent))::DOUBLE AS probability
    FROM counts
),
s1_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s1_fit AS (
    SELECT antecedent AS premise, consequent AS conclusion, p * R AS value FROM s1_er
),
s2_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s2_w1 AS (
    SELECT antecedent AS state, max(p * 0.5::DOUBLE * R + 0.0) AS w FROM s2_er GROUP BY antecedent
),
s2_fit AS (
    SELECT s2_er.antecedent AS premise, s2_er.consequent AS conclusion, s2_er.p * s2_er.R + coalesce(s2_w1.w, 0.0) AS value
    FROM s2_er LEFT JOIN s2_w1 ON s2_w1.state = s2_er.consequent
),
s3_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s3_w2 AS (
    SELECT antecedent AS state, max(p * 0.25::DOUBLE * R + 0.0) AS w FROM s3_er GROUP BY antecedent
),
s3_w1 AS (
    SELECT s3_er.antecedent AS state, max(s3_er.p * 0.5::DOUBLE * s3_er.R + coalesce(s3_w2.w, 0.0)) AS w
    FROM s3_er LEFT JOIN s3_w2 ON s3_w2.state = s3_er.consequent GROUP BY s3_er.antecedent
),
s3_fit AS (
    SELECT s3_er.antecedent AS premise, s3_er.consequent AS conclusion, s3_er.p * s3_er.R + coalesce(s3_w1.w, 0.0) AS value
    FROM s3_er LEFT JOIN s3_w1 ON s3_w1.state = s3_er.consequent
),
s4_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s4_w3 AS (
    SELECT antecedent AS state, max(p * 0.125::DOUBLE * R + 0.0) AS w FROM s4_er GROUP BY antecedent
),
s4_w2 AS (
    SELECT s4_er.antecedent AS state, max(s4_er.p * 0.25::DOUBLE * s4_er.R + coalesce(s4_w3.w, 0.0)) AS w
    FROM s4_er LEFT JOIN s4_w3 ON s4_w3.state = s4_er.consequent GROUP BY s4_er.antecedent
),
s4_w1 AS (
    SELECT s4_er.antecedent AS state, max(s4_er.p * 0.5::DOUBLE * s4_er.R + coalesce(s4_w2.w, 0.0)) AS w
    FROM s4_er LEFT JOIN s4_w2 ON s4_w2.state = s4_er.consequent GROUP BY s4_er.antecedent
),
s4_fit AS (
    SELECT s4_er.antecedent AS premise, s4_er.consequent AS conclusion, s4_er.p * s4_er.R + coalesce(s4_w1.w, 0.0) AS value
    FROM s4_er LEFT JOIN s4_w1 ON s4_w1.state = s4_er.consequent
),
s5_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s5_w4 AS (
    SELECT antecedent AS state, max(p * 0.0625::DOUBLE * R + 0.0) AS w FROM s5_er GROUP BY antecedent
),
s5_w3 AS (
    SELECT s5_er.antecedent AS state, max(s5_er.p * 0.125::DOUBLE * s5_er.R + coalesce(s5_w4.w, 0.0)) AS w
    FROM s5_er LEFT JOIN s5_w4 ON s5_w4.state = s5_er.consequent GROUP BY s5_er.antecedent
),
s5_w2 AS (
    SELECT s5_er.antecedent AS state, max(s5_er.p * 0.25::DOUBLE * s5_er.R + coalesce(s5_w3.w, 0.0)) AS w
    FROM s5_er LEFT JOIN s5_w3 ON s5_w3.state = s5_er.consequent GROUP BY s5_er.antecedent
),
s5_w1 AS (
    SELECT s5_er.antecedent AS state, max(s5_er.p * 0.5::DOUBLE * s5_er.R + coalesce(s5_w2.w, 0.0)) AS w
    FROM s5_er LEFT JOIN s5_w2 ON s5_w2.state = s5_er.consequent GROUP BY s5_er.antecedent
),
s5_fit AS (
    SELECT s5_er.antecedent AS premise, s5_er.consequent AS conclusion, s5_er.p * s5_er.R + coalesce(s5_w1.w, 0.0) AS value
    FROM s5_er LEFT JOIN s5_w1 ON s5_w1.state = s5_er.consequent
),
s6_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s6_w5 AS (
    SELECT antecedent AS state, max(p * 0.03125::DOUBLE * R + 0.0) AS w FROM s6_er GROUP BY antecedent
),
s6_w4 AS (
    SELECT s6_er.antecedent AS state, max(s6_er.p * 0.0625::DOUBLE * s6_er.R + coalesce(s6_w5.w, 0.0)) AS w
    FROM s6_er LEFT JOIN s6_w5 ON s6_w5.state = s6_er.consequent GROUP BY s6_er.antecedent
),
s6_w3 AS (
    SELECT s6_er.antecedent AS state, max(s6_er.p * 0.125::DOUBLE * s6_er.R + coalesce(s6_w4.w, 0.0)) AS w
    FROM s6_er LEFT JOIN s6_w4 ON s6_w4.state = s6_er.consequent GROUP BY s6_er.antecedent
),
s6_w2 AS (
    SELECT s6_er.antecedent AS state, max(s6_er.p * 0.25::DOUBLE * s6_er.R + coalesce(s6_w3.w, 0.0)) AS w
    FROM s6_er LEFT JOIN s6_w3 ON s6_w3.state = s6_er.consequent GROUP BY s6_er.antecedent
),
s6_w1 AS (
    SELECT s6_er.antecedent AS state, max(s6_er.p * 0.5::DOUBLE * s6_er.R + coalesce(s6_w2.w, 0.0)) AS w
    FROM s6_er LEFT JOIN s6_w2 ON s6_w2.state = s6_er.consequent GROUP BY s6_er.antecedent
),
s6_fit AS (
    SELECT s6_er.antecedent AS premise, s6_er.consequent AS conclusion, s6_er.p * s6_er.R + coalesce(s6_w1.w, 0.0) AS value
    FROM s6_er LEFT JOIN s6_w1 ON s6_w1.state = s6_er.consequent
),
s7_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s7_w6 AS (
    SELECT antecedent AS state, max(p * 0.015625::DOUBLE * R + 0.0) AS w FROM s7_er GROUP BY antecedent
),
s7_w5 AS (
    SELECT s7_er.antecedent AS state, max(s7_er.p * 0.03125::DOUBLE * s7_er.R + coalesce(s7_w6.w, 0.0)) AS w
    FROM s7_er LEFT JOIN s7_w6 ON s7_w6.state = s7_er.consequent GROUP BY s7_er.antecedent
),
s7_w4 AS (
    SELECT s7_er.antecedent AS state, max(s7_er.p * 0.0625::DOUBLE * s7_er.R + coalesce(s7_w5.w, 0.0)) AS w
    FROM s7_er LEFT JOIN s7_w5 ON s7_w5.state = s7_er.consequent GROUP BY s7_er.antecedent
),
s7_w3 AS (
    SELECT s7_er.antecedent AS state, max(s7_er.p * 0.125::DOUBLE * s7_er.R + coalesce(s7_w4.w, 0.0)) AS w
    FROM s7_er LEFT JOIN s7_w4 ON s7_w4.state = s7_er.consequent GROUP BY s7_er.antecedent
),
s7_w2 AS (
    SELECT s7_er.antecedent AS state, max(s7_er.p * 0.25::DOUBLE * s7_er.R + coalesce(s7_w3.w, 0.0)) AS w
    FROM s7_er LEFT JOIN s7_w3 ON s7_w3.state = s7_er.consequent GROUP BY s7_er.antecedent
),
s7_w1 AS (
    SELECT s7_er.antecedent AS state, max(s7_er.p * 0.5::DOUBLE * s7_er.R + coalesce(s7_w2.w, 0.0)) AS w
    FROM s7_er LEFT JOIN s7_w2 ON s7_w2.state = s7_er.consequent GROUP BY s7_er.antecedent
),
s7_fit AS (
    SELECT s7_er.antecedent AS premise, s7_er.consequent AS conclusion, s7_er.p * s7_er.R + coalesce(s7_w1.w, 0.0) AS value
    FROM s7_er LEFT JOIN s7_w1 ON s7_w1.state = s7_er.consequent
),
s8_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s8_w7 AS (
    SELECT antecedent AS state, max(p * 0.0078125::DOUBLE * R + 0.0) AS w FROM s8_er GROUP BY antecedent
),
s8_w6 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.015625::DOUBLE * s8_er.R + coalesce(s8_w7.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w7 ON s8_w7.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_w5 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.03125::DOUBLE * s8_er.R + coalesce(s8_w6.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w6 ON s8_w6.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_w4 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.0625::DOUBLE * s8_er.R + coalesce(s8_w5.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w5 ON s8_w5.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_w3 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.125::DOUBLE * s8_er.R + coalesce(s8_w4.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w4 ON s8_w4.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_w2 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.25::DOUBLE * s8_er.R + coalesce(s8_w3.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w3 ON s8_w3.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_w1 AS (
    SELECT s8_er.antecedent AS state, max(s8_er.p * 0.5::DOUBLE * s8_er.R + coalesce(s8_w2.w, 0.0)) AS w
    FROM s8_er LEFT JOIN s8_w2 ON s8_w2.state = s8_er.consequent GROUP BY s8_er.antecedent
),
s8_fit AS (
    SELECT s8_er.antecedent AS premise, s8_er.consequent AS conclusion, s8_er.p * s8_er.R + coalesce(s8_w1.w, 0.0) AS value
    FROM s8_er LEFT JOIN s8_w1 ON s8_w1.state = s8_er.consequent
),
s9_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s9_w8 AS (
    SELECT antecedent AS state, max(p * 0.00390625::DOUBLE * R + 0.0) AS w FROM s9_er GROUP BY antecedent
),
s9_w7 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.0078125::DOUBLE * s9_er.R + coalesce(s9_w8.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w8 ON s9_w8.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w6 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.015625::DOUBLE * s9_er.R + coalesce(s9_w7.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w7 ON s9_w7.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w5 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.03125::DOUBLE * s9_er.R + coalesce(s9_w6.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w6 ON s9_w6.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w4 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.0625::DOUBLE * s9_er.R + coalesce(s9_w5.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w5 ON s9_w5.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w3 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.125::DOUBLE * s9_er.R + coalesce(s9_w4.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w4 ON s9_w4.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w2 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.25::DOUBLE * s9_er.R + coalesce(s9_w3.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w3 ON s9_w3.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_w1 AS (
    SELECT s9_er.antecedent AS state, max(s9_er.p * 0.5::DOUBLE * s9_er.R + coalesce(s9_w2.w, 0.0)) AS w
    FROM s9_er LEFT JOIN s9_w2 ON s9_w2.state = s9_er.consequent GROUP BY s9_er.antecedent
),
s9_fit AS (
    SELECT s9_er.antecedent AS premise, s9_er.consequent AS conclusion, s9_er.p * s9_er.R + coalesce(s9_w1.w, 0.0) AS value
    FROM s9_er LEFT JOIN s9_w1 ON s9_w1.state = s9_er.consequent
),
s10_er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
s10_w9 AS (
    SELECT antecedent AS state, max(p * 0.001953125::DOUBLE * R + 0.0) AS w FROM s10_er GROUP BY antecedent
),
s10_w8 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.00390625::DOUBLE * s10_er.R + coalesce(s10_w9.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w9 ON s10_w9.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w7 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.0078125::DOUBLE * s10_er.R + coalesce(s10_w8.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w8 ON s10_w8.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w6 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.015625::DOUBLE * s10_er.R + coalesce(s10_w7.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w7 ON s10_w7.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w5 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.03125::DOUBLE * s10_er.R + coalesce(s10_w6.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w6 ON s10_w6.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w4 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.0625::DOUBLE * s10_er.R + coalesce(s10_w5.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w5 ON s10_w5.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w3 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.125::DOUBLE * s10_er.R + coalesce(s10_w4.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w4 ON s10_w4.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w2 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.25::DOUBLE * s10_er.R + coalesce(s10_w3.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w3 ON s10_w3.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_w1 AS (
    SELECT s10_er.antecedent AS state, max(s10_er.p * 0.5::DOUBLE * s10_er.R + coalesce(s10_w2.w, 0.0)) AS w
    FROM s10_er LEFT JOIN s10_w2 ON s10_w2.state = s10_er.consequent GROUP BY s10_er.antecedent
),
s10_fit AS (
    SELECT s10_er.antecedent AS premise, s10_er.consequent AS conclusion, s10_er.p * s10_er.R + coalesce(s10_w1.w, 0.0) AS value
    FROM s10_er LEFT JOIN s10_w1 ON s10_w1.state = s10_er.consequent
)
SELECT premise, conclusion, 1 AS depth, value FROM s1_fit
UNION ALL SELECT premise, conclusion, 2 AS depth, value FROM s2_fit
UNION ALL SELECT premise, conclusion, 3 AS depth, value FROM s3_fit
UNION ALL SELECT premise, conclusion, 4 AS depth, value FROM s4_fit
UNION ALL SELECT premise, conclusion, 5 AS depth, value FROM s5_fit
UNION ALL SELECT premise, conclusion, 6 AS depth, value FROM s6_fit
UNION ALL SELECT premise, conclusion, 7 AS depth, value FROM s7_fit
UNION ALL SELECT premise, conclusion, 8 AS depth, value FROM s8_fit
UNION ALL SELECT premise, conclusion, 9 AS depth, value FROM s9_fit
UNION ALL SELECT premise, conclusion, 10 AS depth, value FROM s10_fit
