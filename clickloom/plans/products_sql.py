"""DuckDB SQL equivalents of the queries in :mod:`clickloom.plans.products`."""

from clickloom.plans.sql_parts import COMPLETE_CLICKS, seconds, with_session_id

_SESSION_CLICKS = with_session_id(COMPLETE_CLICKS)

_RUNS = f"""(
WITH steps AS (
    SELECT *, row_number() OVER clicks AS place, lag(product) OVER clicks AS before
    FROM shop_events WHERE event_time IS NOT NULL
    WINDOW clicks AS (PARTITION BY user_id, category ORDER BY event_time, product NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR product <> before)
        OVER (PARTITION BY user_id, category ORDER BY place) - 1 AS run_no
    FROM steps
), ended AS (
    SELECT user_id, category, run_no, first(product ORDER BY place) AS product,
        min(event_time) AS run_start, count(*) AS event_count, list(DISTINCT product) AS products,
        coalesce(lead(min(event_time)) OVER (PARTITION BY user_id, category ORDER BY run_no),
                 CASE WHEN count(*) > 1 THEN max(event_time) END) AS run_end
    FROM numbered GROUP BY user_id, category, run_no
)
SELECT *, {seconds("run_end")} - {seconds("run_start")} AS duration_s FROM ended)"""

PRODUCT_RUNS = f"""
SELECT user_id, category, run_no, product, run_start, run_end, duration_s, event_count
FROM {_RUNS}"""

PRODUCT_RANK_SHORTEST = f"""
SELECT category, product, sum(duration_s)::BIGINT AS total_s,
    (rank() OVER (PARTITION BY category ORDER BY total_s NULLS FIRST))::INT AS product_rank
FROM (SELECT category, unnest(products) AS product, duration_s FROM {_RUNS})
GROUP BY category, product QUALIFY product_rank < 10"""

TOP_PRODUCTS_BY_DWELL = f"""
SELECT category, product, sum(duration_s)::BIGINT AS total_s, count(*) AS runs,
    count(DISTINCT user_id) AS users,
    (rank() OVER (PARTITION BY category ORDER BY total_s DESC))::INT AS product_rank
FROM {_RUNS} WHERE category IS NOT NULL AND product IS NOT NULL AND duration_s IS NOT NULL
GROUP BY category, product QUALIFY product_rank <= 10"""

USER_VISITS = f"""
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
    first(category ORDER BY event_time, category) AS entry_category,
    last(category ORDER BY event_time, category) AS exit_category, count(*) AS event_count,
    count(DISTINCT category) AS categories, count(*) FILTER (category <> before) AS switches
FROM (
    SELECT *, lag(category) OVER (PARTITION BY user_id, session_id ORDER BY event_time, category)
        AS before
    FROM {with_session_id(COMPLETE_CLICKS, "user_id")})
GROUP BY user_id, session_id"""

_SESSION_PARTITION = "PARTITION BY user_id, category, session_id"

SESSION_FUNNEL = f"""
WITH one AS (
    SELECT *, min(event_time) FILTER (event_type = 'open details') OVER ({_SESSION_PARTITION}) AS step_1
    FROM {_SESSION_CLICKS}
), two AS (
    SELECT *, min(event_time) FILTER (event_type = 'check stock' AND event_time >= step_1)
        OVER ({_SESSION_PARTITION}) AS step_2
    FROM one
), three AS (
    SELECT user_id, category, session_id, step_1, step_2,
        min(event_time) FILTER (event_type = 'add to cart' AND event_time >= step_2) AS step_3
    FROM two GROUP BY ALL
)
SELECT category, count(*) AS sessions, count(step_1) AS opened, count(step_2) AS checked,
    count(step_3) AS carted, avg({seconds("step_3")} - {seconds("step_1")}) AS avg_to_cart_s
FROM three GROUP BY category"""

PRODUCT_TRANSITIONS = f"""
SELECT category, from_product, product AS to_product, count(*) AS moves,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY category, from_product) AS move_share
FROM (
    SELECT *, lag(product) OVER ({_SESSION_PARTITION} ORDER BY event_time, product) AS from_product
    FROM {_SESSION_CLICKS} WHERE product IS NOT NULL)
WHERE from_product <> product GROUP BY category, from_product, product"""

PRODUCT_CO_VIEWS = f"""
WITH baskets AS MATERIALIZED (
    SELECT DISTINCT user_id, category, session_id, product FROM {_SESSION_CLICKS}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category, product) AS seen FROM baskets
), sizes AS (
    SELECT category, count(DISTINCT (user_id, session_id)) AS size FROM baskets GROUP BY category
)
SELECT category, a.product, b.product AS other_product,
    (row_number() OVER (PARTITION BY category, a.product ORDER BY count(*) DESC, b.product))::INT
        AS pair_rank,
    count(*) AS together, count(*) * size / (a.seen * b.seen) AS lift
FROM counted a JOIN counted b USING (user_id, category, session_id) JOIN sizes USING (category)
WHERE a.product <> b.product
GROUP BY category, a.product, b.product, a.seen, b.seen, size
HAVING count(*) >= 2 QUALIFY pair_rank <= 5"""

PRODUCT_PAGERANK = f"""
WITH RECURSIVE stops AS MATERIALIZED (
    SELECT *, {seconds("event_time")} AS sec, dense_rank() OVER (ORDER BY category, product) AS node
    FROM {COMPLETE_CLICKS} WHERE product IS NOT NULL
), edges AS MATERIALIZED (
    SELECT source, node AS target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (
        SELECT node, lag(node) OVER path AS source, sec - lag(sec) OVER path AS pause FROM stops
        WINDOW path AS (PARTITION BY user_id ORDER BY event_time, category, product))
    WHERE source <> node AND pause <= 300 GROUP BY source, node
), nodes AS MATERIALIZED (
    SELECT *, count(*) OVER () AS size, node NOT IN (SELECT source FROM edges) AS is_sink
    FROM (SELECT DISTINCT node, category, product FROM stops)
), scores(step, node, is_sink, score) AS (
    SELECT 0, node, is_sink, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, node, is_sink, 0.15 / size + 0.85 * (coalesce(inflow, 0) + stranded / size)
    FROM nodes
    JOIN (SELECT step, sum(score * is_sink::INT) AS stranded FROM scores GROUP BY step) ON step < 20
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow
        FROM scores JOIN edges ON node = source GROUP BY target) ON node = target
)
SELECT category, product, score FROM scores JOIN nodes USING (node) WHERE step = 20"""

CART_REACH_PROBABILITY = f"""
WITH RECURSIVE placed AS (
    SELECT *, row_number() OVER path AS place, lead(product) OVER path AS next_product,
        coalesce(event_type = 'add to cart', false) AS carts
    FROM {_SESSION_CLICKS} WHERE product IS NOT NULL
    WINDOW path AS ({_SESSION_PARTITION} ORDER BY event_time, product, event_type NULLS FIRST)
), walks AS MATERIALIZED (
    SELECT category, product, next_product, carts FROM placed
    QUALIFY coalesce(place <= min(place) FILTER (carts) OVER ({_SESSION_PARTITION}), true)
), chances(step, category, product, observations, chance) AS (
    SELECT 0, category, product, count(*), 0::DOUBLE FROM walks GROUP BY category, product
    UNION ALL
    SELECT c.step + 1, w.category, w.product, count(*),
        avg(CASE WHEN carts THEN 1 WHEN next_product IS NULL THEN 0 ELSE c.chance END)
    FROM walks w JOIN chances c ON w.category = c.category
        AND coalesce(if(carts, NULL, next_product), w.product) = c.product
    WHERE c.step < 20 GROUP BY c.step, w.category, w.product
)
SELECT category, product, observations, chance AS cart_probability FROM chances WHERE step = 20"""

CART_ATTRIBUTION = f"""
WITH placed AS (
    SELECT *, row_number() OVER ({_SESSION_PARTITION} ORDER BY event_time, product, event_type NULLS FIRST)
        AS place
    FROM {_SESSION_CLICKS} WHERE product IS NOT NULL
), walks AS (
    SELECT *, min(place) FILTER (event_type = 'add to cart') OVER ({_SESSION_PARTITION}) AS cart_place
    FROM placed QUALIFY place <= cart_place
), touches AS (
    SELECT category, product, min(place) = 1 AS entered, max(place) = cart_place AS carted,
        1 / count(*) OVER ({_SESSION_PARTITION}) AS credit
    FROM walks GROUP BY user_id, category, session_id, product, cart_place
)
SELECT category, product, count(*) FILTER (entered) AS first_touch,
    count(*) FILTER (carted) AS last_touch, count(*) FILTER (NOT carted) AS assists,
    sum(credit) AS even_credit
FROM touches GROUP BY category, product"""

# Each level extends a session's patterns by one action, matching its earliest later occurrence.
_LONGER_PATTERNS = "".join(
    f""", level_{level} AS (
    SELECT p.session, list_append(steps, a.event_type) AS steps, c.event_time AS reached
    FROM level_{level - 1} p JOIN actions a USING (session) ASOF JOIN clicks c
        ON c.session = p.session AND c.event_type = a.event_type AND p.reached < c.event_time)"""
    for level in range(2, 6)
)

SESSION_ACTION_PATTERNS = f"""
WITH clicks AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, category, session_id) AS session,
        event_type, event_time
    FROM {with_session_id(COMPLETE_CLICKS)}
), actions AS MATERIALIZED (
    SELECT session, event_type, min(event_time) AS first_time FROM clicks
    WHERE event_type IS NOT NULL GROUP BY ALL
), level_1 AS (
    SELECT session, [event_type] AS steps, first_time AS reached FROM actions
){_LONGER_PATTERNS}
SELECT steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4,
    steps[5] AS step_5, count(*) AS sessions,
    count(*) / (SELECT max(session) FROM clicks) AS session_share
FROM (FROM level_2 UNION ALL FROM level_3 UNION ALL FROM level_4 UNION ALL FROM level_5)
GROUP BY steps HAVING 100 * count(*) >= (SELECT max(session) FROM clicks)"""

PRODUCT_VOTE_SCORES = f"""
WITH voters AS (
    SELECT category, product, user_id, count(*) AS votes,
        first(event_type ORDER BY event_time DESC, event_type) = 'upvote' AS is_up
    FROM {COMPLETE_CLICKS} WHERE product IS NOT NULL AND event_type IN ('upvote', 'downvote')
    GROUP BY ALL
), shares AS (
    SELECT category, product, count(*) FILTER (is_up) AS upvoters, count(*) AS n,
        sum(votes)::BIGINT AS votes_cast, avg(is_up::INTEGER) AS p, 1.96::DOUBLE AS z
    FROM voters GROUP BY category, product
)
SELECT category, product, upvoters, n - upvoters AS downvoters, votes_cast,
    (p + z * z / (2 * n) - z * sqrt((p * (1 - p) + z * z / (4 * n)) / n)) / (1 + z * z / n) AS score
FROM shares"""

PRICE_WATCH_CONVERSION = f"""
WITH interests AS (
    SELECT category, product, user_id, event_time, event_type = 'watch price' AS is_watch
    FROM {COMPLETE_CLICKS} WHERE product IS NOT NULL AND event_type IN ('watch price', 'open details')
    QUALIFY row_number() OVER (
        PARTITION BY category, product, user_id ORDER BY is_watch DESC, event_time) = 1
)
SELECT category, count(*) FILTER (is_watch) AS watched,
    count(*) FILTER (is_watch AND is_carted) AS watched_then_carted,
    count(*) FILTER (NOT is_watch) AS only_opened,
    count(*) FILTER (NOT is_watch AND is_carted) AS opened_then_carted
FROM (
    SELECT *, EXISTS (
        FROM shop_events c WHERE c.category = i.category AND c.product = i.product
            AND c.user_id = i.user_id AND c.event_type = 'add to cart'
            AND c.event_time > i.event_time) AS is_carted
    FROM interests i)
GROUP BY category"""
