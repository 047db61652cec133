-- converged_action_values: reference result in DuckDB over the tables registered as views.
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
er AS (
    SELECT e.antecedent, e.consequent, e.probability AS p, coalesce(r.reward, 1.0)::DOUBLE AS R
    FROM edges e LEFT JOIN rewards r ON r.state = e.consequent
),
w63 AS (
    SELECT antecedent AS state, max(p * 1.0842021724855044e-19::DOUBLE * R + 0.0) AS w FROM er GROUP BY antecedent
),
w62 AS (
    SELECT er.antecedent AS state, max(er.p * 2.168404344971009e-19::DOUBLE * er.R + coalesce(w63.w, 0.0)) AS w
    FROM er LEFT JOIN w63 ON w63.state = er.consequent GROUP BY er.antecedent
),
w61 AS (
    SELECT er.antecedent AS state, max(er.p * 4.336808689942018e-19::DOUBLE * er.R + coalesce(w62.w, 0.0)) AS w
    FROM er LEFT JOIN w62 ON w62.state = er.consequent GROUP BY er.antecedent
),
w60 AS (
    SELECT er.antecedent AS state, max(er.p * 8.673617379884035e-19::DOUBLE * er.R + coalesce(w61.w, 0.0)) AS w
    FROM er LEFT JOIN w61 ON w61.state = er.consequent GROUP BY er.antecedent
),
w59 AS (
    SELECT er.antecedent AS state, max(er.p * 1.734723475976807e-18::DOUBLE * er.R + coalesce(w60.w, 0.0)) AS w
    FROM er LEFT JOIN w60 ON w60.state = er.consequent GROUP BY er.antecedent
),
w58 AS (
    SELECT er.antecedent AS state, max(er.p * 3.469446951953614e-18::DOUBLE * er.R + coalesce(w59.w, 0.0)) AS w
    FROM er LEFT JOIN w59 ON w59.state = er.consequent GROUP BY er.antecedent
),
w57 AS (
    SELECT er.antecedent AS state, max(er.p * 6.938893903907228e-18::DOUBLE * er.R + coalesce(w58.w, 0.0)) AS w
    FROM er LEFT JOIN w58 ON w58.state = er.consequent GROUP BY er.antecedent
),
w56 AS (
    SELECT er.antecedent AS state, max(er.p * 1.3877787807814457e-17::DOUBLE * er.R + coalesce(w57.w, 0.0)) AS w
    FROM er LEFT JOIN w57 ON w57.state = er.consequent GROUP BY er.antecedent
),
w55 AS (
    SELECT er.antecedent AS state, max(er.p * 2.7755575615628914e-17::DOUBLE * er.R + coalesce(w56.w, 0.0)) AS w
    FROM er LEFT JOIN w56 ON w56.state = er.consequent GROUP BY er.antecedent
),
w54 AS (
    SELECT er.antecedent AS state, max(er.p * 5.551115123125783e-17::DOUBLE * er.R + coalesce(w55.w, 0.0)) AS w
    FROM er LEFT JOIN w55 ON w55.state = er.consequent GROUP BY er.antecedent
),
w53 AS (
    SELECT er.antecedent AS state, max(er.p * 1.1102230246251565e-16::DOUBLE * er.R + coalesce(w54.w, 0.0)) AS w
    FROM er LEFT JOIN w54 ON w54.state = er.consequent GROUP BY er.antecedent
),
w52 AS (
    SELECT er.antecedent AS state, max(er.p * 2.220446049250313e-16::DOUBLE * er.R + coalesce(w53.w, 0.0)) AS w
    FROM er LEFT JOIN w53 ON w53.state = er.consequent GROUP BY er.antecedent
),
w51 AS (
    SELECT er.antecedent AS state, max(er.p * 4.440892098500626e-16::DOUBLE * er.R + coalesce(w52.w, 0.0)) AS w
    FROM er LEFT JOIN w52 ON w52.state = er.consequent GROUP BY er.antecedent
),
w50 AS (
    SELECT er.antecedent AS state, max(er.p * 8.881784197001252e-16::DOUBLE * er.R + coalesce(w51.w, 0.0)) AS w
    FROM er LEFT JOIN w51 ON w51.state = er.consequent GROUP BY er.antecedent
),
w49 AS (
    SELECT er.antecedent AS state, max(er.p * 1.7763568394002505e-15::DOUBLE * er.R + coalesce(w50.w, 0.0)) AS w
    FROM er LEFT JOIN w50 ON w50.state = er.consequent GROUP BY er.antecedent
),
w48 AS (
    SELECT er.antecedent AS state, max(er.p * 3.552713678800501e-15::DOUBLE * er.R + coalesce(w49.w, 0.0)) AS w
    FROM er LEFT JOIN w49 ON w49.state = er.consequent GROUP BY er.antecedent
),
w47 AS (
    SELECT er.antecedent AS state, max(er.p * 7.105427357601002e-15::DOUBLE * er.R + coalesce(w48.w, 0.0)) AS w
    FROM er LEFT JOIN w48 ON w48.state = er.consequent GROUP BY er.antecedent
),
w46 AS (
    SELECT er.antecedent AS state, max(er.p * 1.4210854715202004e-14::DOUBLE * er.R + coalesce(w47.w, 0.0)) AS w
    FROM er LEFT JOIN w47 ON w47.state = er.consequent GROUP BY er.antecedent
),
w45 AS (
    SELECT er.antecedent AS state, max(er.p * 2.842170943040401e-14::DOUBLE * er.R + coalesce(w46.w, 0.0)) AS w
    FROM er LEFT JOIN w46 ON w46.state = er.consequent GROUP BY er.antecedent
),
w44 AS (
    SELECT er.antecedent AS state, max(er.p * 5.684341886080802e-14::DOUBLE * er.R + coalesce(w45.w, 0.0)) AS w
    FROM er LEFT JOIN w45 ON w45.state = er.consequent GROUP BY er.antecedent
),
w43 AS (
    SELECT er.antecedent AS state, max(er.p * 1.1368683772161603e-13::DOUBLE * er.R + coalesce(w44.w, 0.0)) AS w
    FROM er LEFT JOIN w44 ON w44.state = er.consequent GROUP BY er.antecedent
),
w42 AS (
    SELECT er.antecedent AS state, max(er.p * 2.2737367544323206e-13::DOUBLE * er.R + coalesce(w43.w, 0.0)) AS w
    FROM er LEFT JOIN w43 ON w43.state = er.consequent GROUP BY er.antecedent
),
w41 AS (
    SELECT er.antecedent AS state, max(er.p * 4.547473508864641e-13::DOUBLE * er.R + coalesce(w42.w, 0.0)) AS w
    FROM er LEFT JOIN w42 ON w42.state = er.consequent GROUP BY er.antecedent
),
w40 AS (
    SELECT er.antecedent AS state, max(er.p * 9.094947017729282e-13::DOUBLE * er.R + coalesce(w41.w, 0.0)) AS w
    FROM er LEFT JOIN w41 ON w41.state = er.consequent GROUP BY er.antecedent
),
w39 AS (
    SELECT er.antecedent AS state, max(er.p * 1.8189894035458565e-12::DOUBLE * er.R + coalesce(w40.w, 0.0)) AS w
    FROM er LEFT JOIN w40 ON w40.state = er.consequent GROUP BY er.antecedent
),
w38 AS (
    SELECT er.antecedent AS state, max(er.p * 3.637978807091713e-12::DOUBLE * er.R + coalesce(w39.w, 0.0)) AS w
    FROM er LEFT JOIN w39 ON w39.state = er.consequent GROUP BY er.antecedent
),
w37 AS (
    SELECT er.antecedent AS state, max(er.p * 7.275957614183426e-12::DOUBLE * er.R + coalesce(w38.w, 0.0)) AS w
    FROM er LEFT JOIN w38 ON w38.state = er.consequent GROUP BY er.antecedent
),
w36 AS (
    SELECT er.antecedent AS state, max(er.p * 1.4551915228366852e-11::DOUBLE * er.R + coalesce(w37.w, 0.0)) AS w
    FROM er LEFT JOIN w37 ON w37.state = er.consequent GROUP BY er.antecedent
),
w35 AS (
    SELECT er.antecedent AS state, max(er.p * 2.9103830456733704e-11::DOUBLE * er.R + coalesce(w36.w, 0.0)) AS w
    FROM er LEFT JOIN w36 ON w36.state = er.consequent GROUP BY er.antecedent
),
w34 AS (
    SELECT er.antecedent AS state, max(er.p * 5.820766091346741e-11::DOUBLE * er.R + coalesce(w35.w, 0.0)) AS w
    FROM er LEFT JOIN w35 ON w35.state = er.consequent GROUP BY er.antecedent
),
w33 AS (
    SELECT er.antecedent AS state, max(er.p * 1.1641532182693481e-10::DOUBLE * er.R + coalesce(w34.w, 0.0)) AS w
    FROM er LEFT JOIN w34 ON w34.state = er.consequent GROUP BY er.antecedent
),
w32 AS (
    SELECT er.antecedent AS state, max(er.p * 2.3283064365386963e-10::DOUBLE * er.R + coalesce(w33.w, 0.0)) AS w
    FROM er LEFT JOIN w33 ON w33.state = er.consequent GROUP BY er.antecedent
),
w31 AS (
    SELECT er.antecedent AS state, max(er.p * 4.656612873077393e-10::DOUBLE * er.R + coalesce(w32.w, 0.0)) AS w
    FROM er LEFT JOIN w32 ON w32.state = er.consequent GROUP BY er.antecedent
),
w30 AS (
    SELECT er.antecedent AS state, max(er.p * 9.313225746154785e-10::DOUBLE * er.R + coalesce(w31.w, 0.0)) AS w
    FROM er LEFT JOIN w31 ON w31.state = er.consequent GROUP BY er.antecedent
),
w29 AS (
    SELECT er.antecedent AS state, max(er.p * 1.862645149230957e-09::DOUBLE * er.R + coalesce(w30.w, 0.0)) AS w
    FROM er LEFT JOIN w30 ON w30.state = er.consequent GROUP BY er.antecedent
),
w28 AS (
    SELECT er.antecedent AS state, max(er.p * 3.725290298461914e-09::DOUBLE * er.R + coalesce(w29.w, 0.0)) AS w
    FROM er LEFT JOIN w29 ON w29.state = er.consequent GROUP BY er.antecedent
),
w27 AS (
    SELECT er.antecedent AS state, max(er.p * 7.450580596923828e-09::DOUBLE * er.R + coalesce(w28.w, 0.0)) AS w
    FROM er LEFT JOIN w28 ON w28.state = er.consequent GROUP BY er.antecedent
),
w26 AS (
    SELECT er.antecedent AS state, max(er.p * 1.4901161193847656e-08::DOUBLE * er.R + coalesce(w27.w, 0.0)) AS w
    FROM er LEFT JOIN w27 ON w27.state = er.consequent GROUP BY er.antecedent
),
w25 AS (
    SELECT er.antecedent AS state, max(er.p * 2.9802322387695312e-08::DOUBLE * er.R + coalesce(w26.w, 0.0)) AS w
    FROM er LEFT JOIN w26 ON w26.state = er.consequent GROUP BY er.antecedent
),
w24 AS (
    SELECT er.antecedent AS state, max(er.p * 5.960464477539063e-08::DOUBLE * er.R + coalesce(w25.w, 0.0)) AS w
    FROM er LEFT JOIN w25 ON w25.state = er.consequent GROUP BY er.antecedent
),
w23 AS (
    SELECT er.antecedent AS state, max(er.p * 1.1920928955078125e-07::DOUBLE * er.R + coalesce(w24.w, 0.0)) AS w
    FROM er LEFT JOIN w24 ON w24.state = er.consequent GROUP BY er.antecedent
),
w22 AS (
    SELECT er.antecedent AS state, max(er.p * 2.384185791015625e-07::DOUBLE * er.R + coalesce(w23.w, 0.0)) AS w
    FROM er LEFT JOIN w23 ON w23.state = er.consequent GROUP BY er.antecedent
),
w21 AS (
    SELECT er.antecedent AS state, max(er.p * 4.76837158203125e-07::DOUBLE * er.R + coalesce(w22.w, 0.0)) AS w
    FROM er LEFT JOIN w22 ON w22.state = er.consequent GROUP BY er.antecedent
),
w20 AS (
    SELECT er.antecedent AS state, max(er.p * 9.5367431640625e-07::DOUBLE * er.R + coalesce(w21.w, 0.0)) AS w
    FROM er LEFT JOIN w21 ON w21.state = er.consequent GROUP BY er.antecedent
),
w19 AS (
    SELECT er.antecedent AS state, max(er.p * 1.9073486328125e-06::DOUBLE * er.R + coalesce(w20.w, 0.0)) AS w
    FROM er LEFT JOIN w20 ON w20.state = er.consequent GROUP BY er.antecedent
),
w18 AS (
    SELECT er.antecedent AS state, max(er.p * 3.814697265625e-06::DOUBLE * er.R + coalesce(w19.w, 0.0)) AS w
    FROM er LEFT JOIN w19 ON w19.state = er.consequent GROUP BY er.antecedent
),
w17 AS (
    SELECT er.antecedent AS state, max(er.p * 7.62939453125e-06::DOUBLE * er.R + coalesce(w18.w, 0.0)) AS w
    FROM er LEFT JOIN w18 ON w18.state = er.consequent GROUP BY er.antecedent
),
w16 AS (
    SELECT er.antecedent AS state, max(er.p * 1.52587890625e-05::DOUBLE * er.R + coalesce(w17.w, 0.0)) AS w
    FROM er LEFT JOIN w17 ON w17.state = er.consequent GROUP BY er.antecedent
),
w15 AS (
    SELECT er.antecedent AS state, max(er.p * 3.0517578125e-05::DOUBLE * er.R + coalesce(w16.w, 0.0)) AS w
    FROM er LEFT JOIN w16 ON w16.state = er.consequent GROUP BY er.antecedent
),
w14 AS (
    SELECT er.antecedent AS state, max(er.p * 6.103515625e-05::DOUBLE * er.R + coalesce(w15.w, 0.0)) AS w
    FROM er LEFT JOIN w15 ON w15.state = er.consequent GROUP BY er.antecedent
),
w13 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0001220703125::DOUBLE * er.R + coalesce(w14.w, 0.0)) AS w
    FROM er LEFT JOIN w14 ON w14.state = er.consequent GROUP BY er.antecedent
),
w12 AS (
    SELECT er.antecedent AS state, max(er.p * 0.000244140625::DOUBLE * er.R + coalesce(w13.w, 0.0)) AS w
    FROM er LEFT JOIN w13 ON w13.state = er.consequent GROUP BY er.antecedent
),
w11 AS (
    SELECT er.antecedent AS state, max(er.p * 0.00048828125::DOUBLE * er.R + coalesce(w12.w, 0.0)) AS w
    FROM er LEFT JOIN w12 ON w12.state = er.consequent GROUP BY er.antecedent
),
w10 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0009765625::DOUBLE * er.R + coalesce(w11.w, 0.0)) AS w
    FROM er LEFT JOIN w11 ON w11.state = er.consequent GROUP BY er.antecedent
),
w9 AS (
    SELECT er.antecedent AS state, max(er.p * 0.001953125::DOUBLE * er.R + coalesce(w10.w, 0.0)) AS w
    FROM er LEFT JOIN w10 ON w10.state = er.consequent GROUP BY er.antecedent
),
w8 AS (
    SELECT er.antecedent AS state, max(er.p * 0.00390625::DOUBLE * er.R + coalesce(w9.w, 0.0)) AS w
    FROM er LEFT JOIN w9 ON w9.state = er.consequent GROUP BY er.antecedent
),
w7 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0078125::DOUBLE * er.R + coalesce(w8.w, 0.0)) AS w
    FROM er LEFT JOIN w8 ON w8.state = er.consequent GROUP BY er.antecedent
),
w6 AS (
    SELECT er.antecedent AS state, max(er.p * 0.015625::DOUBLE * er.R + coalesce(w7.w, 0.0)) AS w
    FROM er LEFT JOIN w7 ON w7.state = er.consequent GROUP BY er.antecedent
),
w5 AS (
    SELECT er.antecedent AS state, max(er.p * 0.03125::DOUBLE * er.R + coalesce(w6.w, 0.0)) AS w
    FROM er LEFT JOIN w6 ON w6.state = er.consequent GROUP BY er.antecedent
),
w4 AS (
    SELECT er.antecedent AS state, max(er.p * 0.0625::DOUBLE * er.R + coalesce(w5.w, 0.0)) AS w
    FROM er LEFT JOIN w5 ON w5.state = er.consequent GROUP BY er.antecedent
),
w3 AS (
    SELECT er.antecedent AS state, max(er.p * 0.125::DOUBLE * er.R + coalesce(w4.w, 0.0)) AS w
    FROM er LEFT JOIN w4 ON w4.state = er.consequent GROUP BY er.antecedent
),
w2 AS (
    SELECT er.antecedent AS state, max(er.p * 0.25::DOUBLE * er.R + coalesce(w3.w, 0.0)) AS w
    FROM er LEFT JOIN w3 ON w3.state = er.consequent GROUP BY er.antecedent
),
w1 AS (
    SELECT er.antecedent AS state, max(er.p * 0.5::DOUBLE * er.R + coalesce(w2.w, 0.0)) AS w
    FROM er LEFT JOIN w2 ON w2.state = er.consequent GROUP BY er.antecedent
),
fitted AS (
    SELECT er.antecedent AS premise, er.consequent AS conclusion, er.p * er.R + coalesce(w1.w, 0.0) AS value
    FROM er LEFT JOIN w1 ON w1.state = er.consequent
)
SELECT premise, conclusion, value FROM fitted
