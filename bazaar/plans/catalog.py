"""Catalog reports: prices over time, reviews, product vectors, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.text import norm_code, norm_text
from bazaar.functions.unicode import casefold_nfc
from bazaar.functions.vectors import dot, is_clean_vector, l2_norm, sum_of_squares
from bazaar.operators.ordered import carry_last, neighbours, running_sums
from bazaar.plans.common import NON_REVENUE_STATES, lines_once, purchases_once, tables

# Longest review chunk, in characters.
CHUNK_CHARS = 500
# A pair of products is reported when at least this many purchases hold both.
MIN_PAIR_SUPPORT = 5


def price_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price change with the interval it was in effect: until the product's
    next change (ordered by time, then change_id), open-ended for the last."""
    pc = tables(spark, base_dir).price_changes.select(
        "change_id", "product_id", "price", "effective_ts")
    out = neighbours(pc, "product_id", ["effective_ts", "change_id"],
                     F.date_trunc("day", F.col("effective_ts")),
                     leads={"valid_to": (F.col("effective_ts"), 1)})
    return out.select("change_id", "product_id", "price",
                      F.col("effective_ts").alias("valid_from"), "valid_to")


PRICE_VALIDITY_INTERVALS_SQL = """
SELECT change_id, product_id, price, effective_ts AS valid_from,
       lead(effective_ts) OVER (PARTITION BY product_id ORDER BY effective_ts, change_id) AS valid_to
FROM price_changes
"""


def price_at_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each purchase line, the catalog price in effect when the purchase was
    placed: the product's latest change at or before placed_ts, the largest
    change_id among changes at that instant (a backward as-of join).

    Changes and lines are merged into one per-product stream ordered by time;
    a change sorts before a line at the same instant, and the last change seen
    is carried forward onto the lines.  Chunking by hour keeps a best-selling
    product spread over many tasks.
    """
    t = tables(spark, base_dir)
    heads = purchases_once(t).select("purchase_id", "placed_ts")
    lines = lines_once(t).where(F.col("product_id").isNotNull()).select(
        "purchase_id", "line_no", "product_id", "unit_price")
    probes = lines.join(heads, "purchase_id").select(
        "product_id", F.col("placed_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.col("purchase_id").alias("_id"), "purchase_id", "line_no", "unit_price",
        F.lit(None).cast("struct<price:decimal(10,2),change_id:bigint>").alias("_change"))
    changes = t.price_changes.select(
        "product_id", F.col("effective_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.col("change_id").alias("_id"), F.lit(None).cast("bigint").alias("purchase_id"),
        F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("decimal(10,2)").alias("unit_price"),
        F.struct("price", "change_id").alias("_change"))
    carried = carry_last(changes.unionByName(probes), "product_id", ["_t", "_kind", "_id"],
                         F.date_trunc("hour", F.col("_t")), F.col("_change"), "_in_effect")
    return carried.where(F.col("_kind") == 1).select(
        "purchase_id", "line_no", "product_id", F.col("_t").alias("placed_ts"), "unit_price",
        F.col("_in_effect.price").alias("price_in_effect"),
        F.col("_in_effect.change_id").alias("change_id"))


PRICE_AT_PURCHASE_SQL = """
WITH l AS (
  SELECT l.purchase_id, l.line_no, l.product_id, l.unit_price, p.placed_ts,
         row_number() OVER () AS lid
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  JOIN (SELECT DISTINCT purchase_id, placed_ts FROM purchases) p ON l.purchase_id = p.purchase_id
  WHERE l.product_id IS NOT NULL),
m AS (
  SELECT l.*, c.price, c.change_id,
         row_number() OVER (PARTITION BY l.lid ORDER BY c.effective_ts DESC NULLS LAST,
                            c.change_id DESC NULLS LAST) AS rn
  FROM l LEFT JOIN price_changes c ON c.product_id = l.product_id AND c.effective_ts <= l.placed_ts)
SELECT purchase_id, line_no, product_id, placed_ts, unit_price, price AS price_in_effect, change_id
FROM m WHERE rn = 1
"""


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review counts and rating statistics per catalog product.

    Reviews are aggregated per product first (combined map-side), then joined
    to the catalog, so a very popular product adds no join skew.
    """
    t = tables(spark, base_dir)
    per_product = t.reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating") <= 2).alias("n_low"))
    return per_product.join(t.products.select("product_id", "title"), "product_id").select(
        "product_id", "title", "n_reviews", "n_ratings", "avg_rating", "n_low")


PRODUCT_RATING_SUMMARY_SQL = """
SELECT r.product_id, p.title, COUNT(*)::BIGINT AS n_reviews, COUNT(r.rating)::BIGINT AS n_ratings,
       AVG(r.rating)::DOUBLE AS avg_rating, COUNT(*) FILTER (WHERE r.rating <= 2)::BIGINT AS n_low
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY r.product_id, p.title
"""


def review_copy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of two or more reviews whose bodies are equal after lower-casing
    and folding white space (no other Unicode normalization)."""
    r = tables(spark, base_dir).reviews.where(F.col("body").isNotNull())
    groups = r.groupBy(norm_text("body").alias("norm_body")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("review_id").alias("first_review_id"))
    return groups.where(F.col("n_reviews") >= 2)


REVIEW_COPY_COUNTS_SQL = """
SELECT trim(regexp_replace(lower(body), '[ \\t\\n\\r\\f\\x0B\\xA0]+', ' ', 'g'), ' ') AS norm_body,
       COUNT(*)::BIGINT AS n_reviews, COUNT(DISTINCT product_id)::BIGINT AS n_products,
       MIN(review_id) AS first_review_id
FROM reviews WHERE body IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def review_unicode_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review bodies in NFC with full case folding and white space folded;
    ``changed`` tells whether the text differs from the stored body."""
    r = tables(spark, base_dir).reviews.where(F.col("body").isNotNull())
    folded = r.select("review_id", "body", casefold_nfc(F.col("body")).alias("body_norm"))
    return folded.select("review_id", "body_norm",
                         (F.col("body_norm") != F.col("body")).alias("changed"))


def review_chunks(spark: SparkSession, base_dir: str, max_chars: int = CHUNK_CHARS) -> DataFrame:
    """Review bodies cut into chunks of at most ``max_chars`` characters on word
    boundaries, filled greedily; a longer single word is a chunk of its own.

    The packing runs JVM-side as a fold over the body's words.
    """
    r = tables(spark, base_dir).reviews.where(F.col("body").isNotNull())
    words = F.filter(F.split(F.col("body"), r"(?U)\s+"), lambda w: F.length(w) > 0)
    start = F.struct(F.array().cast("array<string>").alias("done"),
                     F.lit(None).cast("string").alias("cur"))

    def step(acc, w):
        cur = acc["cur"]
        fits = cur.isNotNull() & (F.length(cur) + 1 + F.length(w) <= max_chars)
        return F.when(cur.isNull(), F.struct(acc["done"].alias("done"), w.alias("cur"))) \
            .when(fits, F.struct(acc["done"].alias("done"), F.concat(cur, F.lit(" "), w).alias("cur"))) \
            .otherwise(F.struct(F.concat(acc["done"], F.array(cur)).alias("done"), w.alias("cur")))

    def finish(acc):
        return F.when(acc["cur"].isNull(), acc["done"]).otherwise(
            F.concat(acc["done"], F.array(acc["cur"])))

    chunks = r.select("review_id", F.aggregate(words, start, step, finish).alias("_chunks"))
    out = chunks.select("review_id", F.posexplode("_chunks").alias("_pos", "chunk"))
    return out.select("review_id", (F.col("_pos") + 1).cast("int").alias("chunk_no"), "chunk",
                      F.length("chunk").cast("int").alias("n_chars"))


def vector_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and Euclidean norm of each product vector (NaN if an element is
    NaN, null if an element is null, 0 for an empty vector)."""
    pv = tables(spark, base_dir).product_vectors.where(F.col("embedding").isNotNull())
    return pv.select("product_id", "model", F.size("embedding").cast("int").alias("n_dims"),
                     l2_norm("embedding").alias("l2_norm"))


VECTOR_NORMS_SQL = """
SELECT product_id, model, len(embedding)::INTEGER AS n_dims,
       sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)))
         * CASE WHEN list_contains(list_transform(embedding, lambda x: x IS NULL), true) THEN NULL ELSE 1 END
         AS l2_norm
FROM product_vectors WHERE embedding IS NOT NULL
"""


def category_centroids(spark: SparkSession, base_dir: str, dims: int = 32) -> DataFrame:
    """Element-wise mean vector per (normalized category, model) over clean
    vectors of ``dims`` elements.

    Vectors are exploded to (position, value) and averaged per position, so
    the work is spread by (category, model, position) and combined map-side.
    """
    t = tables(spark, base_dir)
    pv = t.product_vectors.where(is_clean_vector("embedding", dims)).select(
        "product_id", "model", "embedding")
    cats = t.products.select("product_id", norm_code("category").alias("category"))
    joined = pv.join(cats, "product_id")
    cells = joined.select("category", "model", F.posexplode("embedding").alias("pos", "x"))
    # Every kept vector has all positions, so each position's count is the
    # number of vectors in the group.
    # Exact decimal sums: the mean does not depend on how partial sums combine.
    means = cells.groupBy("category", "model", "pos").agg(
        (F.sum(F.col("x").cast("double").cast("decimal(38,18)")).cast("double")
         / F.count(F.lit(1))).alias("m"), F.count(F.lit(1)).alias("n"))
    return means.groupBy("category", "model").agg(
        F.max("n").alias("n_vectors"),
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "m"))), lambda e: e["m"]).alias("centroid"))


CATEGORY_CENTROIDS_SQL = """
WITH v AS (
  SELECT lower(trim(p.category, E' \\t\\n\\r')) AS category, pv.model, pv.product_id, pv.embedding
  FROM product_vectors pv JOIN products p ON pv.product_id = p.product_id
  WHERE pv.embedding IS NOT NULL AND len(pv.embedding) = 32
    AND NOT list_contains(list_transform(pv.embedding, lambda x: x IS NULL OR isnan(x)), true)),
c AS (SELECT category, model, i,
             SUM(embedding[i]::DOUBLE::DECIMAL(38,18))::DOUBLE / COUNT(*) AS m
      FROM v, range(1, 33) r(i) GROUP BY category, model, i)
SELECT v2.category, v2.model, v2.n_vectors, c2.centroid FROM
  (SELECT category, model, COUNT(*)::BIGINT AS n_vectors FROM v GROUP BY 1, 2) v2
  JOIN (SELECT category, model, list(m ORDER BY i) AS centroid FROM c GROUP BY 1, 2) c2
  ON v2.category IS NOT DISTINCT FROM c2.category AND v2.model = c2.model
"""


def model_vector_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity between each product's v1 and v2 vectors (both clean and
    of equal non-zero length); null when a norm is 0."""
    pv = tables(spark, base_dir).product_vectors.where(
        is_clean_vector("embedding") & (F.size("embedding") > 0))
    v1 = pv.where(F.col("model") == "v1").select("product_id", F.col("embedding").alias("a"))
    v2 = pv.where(F.col("model") == "v2").select("product_id", F.col("embedding").alias("b"))
    pairs = v1.join(v2, "product_id").where(F.size("a") == F.size("b"))
    norms = F.sqrt(sum_of_squares("a")) * F.sqrt(sum_of_squares("b"))
    return pairs.select("product_id", F.size("a").cast("int").alias("n_dims"),
                        F.when(norms != 0, dot("a", "b") / norms).alias("cosine"))


def _baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (purchase, product) pairs of the distinct lines with a product."""
    lines = lines_once(tables(spark, base_dir)).where(F.col("product_id").isNotNull())
    return lines.select("purchase_id", "product_id").distinct()


def _frequent_pairs(baskets: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """(pair counts of at least ``min_support``, per-product basket counts)."""
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    frequent = per_product.where(F.col("n_baskets") >= min_support).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("purchase_id", F.col("product_id").alias("product_a"))
    b = kept.select("purchase_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "purchase_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_purchases")).where(F.col("n_purchases") >= min_support)
    return counted, per_product


def product_pair_lift(spark: SparkSession, base_dir: str,
                      min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Support, confidence both ways and lift of products bought together in
    at least ``min_support`` purchases, to rank cross-sell suggestions.

    support = baskets with both / all baskets; confidence_ab = baskets with
    both / baskets with a (and _ba for b); lift = support / (share of a x share
    of b).  Baskets are purchases with at least one line naming a product.
    """
    baskets = _baskets(spark, base_dir)
    pairs, per_product = _frequent_pairs(baskets, min_support)
    total = baskets.select(F.count_distinct("purchase_id")).scalar()
    na = per_product.select(F.col("product_id").alias("product_a"), F.col("n_baskets").alias("_na"))
    nb = per_product.select(F.col("product_id").alias("product_b"), F.col("n_baskets").alias("_nb"))
    joined = pairs.join(na, "product_a").join(nb, "product_b")
    n = F.col("n_purchases").cast("double")
    return joined.select(
        "product_a", "product_b", "n_purchases",
        (n / total).alias("support"),
        (n / F.col("_na")).alias("confidence_ab"),
        (n / F.col("_nb")).alias("confidence_ba"),
        (n * total / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift"))


PRODUCT_PAIR_LIFT_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, product_id FROM purchase_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS nb FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT purchase_id) AS total FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_purchases
      FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT p.product_a, p.product_b, p.n_purchases::BIGINT AS n_purchases,
       p.n_purchases::DOUBLE / t.total AS support,
       p.n_purchases::DOUBLE / na.nb AS confidence_ab,
       p.n_purchases::DOUBLE / nb.nb AS confidence_ba,
       p.n_purchases::DOUBLE * t.total / (na.nb::DOUBLE * nb.nb) AS lift
FROM p JOIN n na ON na.product_id = p.product_a JOIN n nb ON nb.product_id = p.product_b, t
"""


def product_pairs_bought_together(spark: SparkSession, base_dir: str,
                                  min_support: int = MIN_PAIR_SUPPORT) -> DataFrame:
    """Pairs of different products that appear together in at least
    ``min_support`` purchases.

    A pair can only reach the support if each of its products does, so
    baskets are first cut down to products bought in at least ``min_support``
    purchases (the a-priori rule); only pairs of those products are formed.
    Pair counts are combined map-side.
    """
    pairs, _ = _frequent_pairs(_baskets(spark, base_dir), min_support)
    return pairs


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT purchase_id, product_id FROM purchase_lines WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*)::BIGINT AS n_purchases
FROM b x JOIN b y ON x.purchase_id = y.purchase_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


def price_change_impact(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Units and lines sold of the product in the ``days`` before each price
    change and in the ``days`` from the change on, to assess its effect.

    Lines count once (repeated deliveries removed), need an existing header,
    and exclude cancelled and returned purchases.  As in the other interval
    reports no line is paired with a change: each change adds three probe rows
    (at t - days, t, t + days) to the product's time-ordered stream of lines;
    a running sum read at a probe is what sold strictly before that instant,
    and differences of probes give the two windows.  Chunking by day keeps a
    best-selling product spread over many tasks.
    """
    t = tables(spark, base_dir)
    heads = purchases_once(t).where(~norm_code("status").isin(NON_REVENUE_STATES)).select(
        "purchase_id", "placed_ts")
    sold = lines_once(t).where(F.col("product_id").isNotNull()).join(heads, "purchase_id").select(
        "product_id", F.col("placed_ts").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_change"), F.lit(0).alias("_side"),
        F.col("quantity").cast("bigint").alias("_q"), F.lit(1).cast("bigint").alias("_l"))
    changes = t.price_changes.select("change_id", "product_id", "effective_ts")
    span = F.expr(f"INTERVAL {days} DAYS")
    probes = changes.withColumn("_side", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).select(
        "product_id", (F.col("effective_ts") + span * F.col("_side")).alias("_t"), F.lit(0).alias("_kind"),
        F.col("change_id").alias("_change"), "_side", F.lit(0).cast("bigint").alias("_q"),
        F.lit(0).cast("bigint").alias("_l"))
    stream = sold.unionByName(probes)
    summed = running_sums(stream, "product_id", ["_t", "_kind", "_change", "_side"],
                          F.date_trunc("day", F.col("_t")), {"_units": F.col("_q"), "_lines": F.col("_l")})
    at = summed.where(F.col("_kind") == 0).groupBy(F.col("_change").alias("change_id")).agg(
        *[F.max(F.when(F.col("_side") == s, F.col(c))).alias(f"{c}{s + 1}")
          for s in (-1, 0, 1) for c in ("_units", "_lines")])
    return changes.join(at, "change_id").select(
        "change_id", "product_id", "effective_ts",
        (F.col("_units1") - F.col("_units0")).alias("units_before"),
        (F.col("_units2") - F.col("_units1")).alias("units_after"),
        (F.col("_lines1") - F.col("_lines0")).alias("lines_before"),
        (F.col("_lines2") - F.col("_lines1")).alias("lines_after"))


PRICE_CHANGE_IMPACT_SQL = """
WITH s AS (
  SELECT l.product_id, p.placed_ts, l.quantity
  FROM (SELECT DISTINCT * FROM purchase_lines) l
  JOIN (SELECT DISTINCT purchase_id, placed_ts, status FROM purchases) p ON l.purchase_id = p.purchase_id
  WHERE l.product_id IS NOT NULL
    AND lower(trim(p.status, E' \\t\\n\\r')) NOT IN ('cancelled', 'returned'))
SELECT c.change_id, c.product_id, c.effective_ts,
       COALESCE(SUM(s.quantity) FILTER (WHERE s.placed_ts < c.effective_ts), 0)::BIGINT AS units_before,
       COALESCE(SUM(s.quantity) FILTER (WHERE s.placed_ts >= c.effective_ts), 0)::BIGINT AS units_after,
       COUNT(s.quantity) FILTER (WHERE s.placed_ts < c.effective_ts)::BIGINT AS lines_before,
       COUNT(s.quantity) FILTER (WHERE s.placed_ts >= c.effective_ts)::BIGINT AS lines_after
FROM price_changes c LEFT JOIN s ON s.product_id = c.product_id
 AND s.placed_ts >= c.effective_ts - INTERVAL 7 DAYS AND s.placed_ts < c.effective_ts + INTERVAL 7 DAYS
GROUP BY c.change_id, c.product_id, c.effective_ts
"""


MODEL_VECTOR_AGREEMENT_SQL = """
WITH v AS (
  SELECT product_id, model, embedding::DOUBLE[] AS e FROM product_vectors
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND NOT list_contains(list_transform(embedding, lambda x: x IS NULL OR isnan(x)), true)),
p AS (SELECT a.product_id, a.e AS a, b.e AS b FROM v a JOIN v b
      ON a.product_id = b.product_id AND a.model = 'v1' AND b.model = 'v2' AND len(a.e) = len(b.e))
SELECT product_id, len(a)::INTEGER AS n_dims,
       CASE WHEN list_dot_product(a, a) = 0 OR list_dot_product(b, b) = 0 THEN NULL
            ELSE list_dot_product(a, b) / (sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b))) END AS cosine
FROM p
"""
