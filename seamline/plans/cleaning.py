"""Raw detail rows to the typed catalog, and audits of that cleaning.

The cleaning is one narrow projection (parsing and normalising every column
with built-in expressions), one filter and one partially aggregated
``keep_last`` shuffle on the catalog key. Fibre shares are computed after the
shuffle, on the surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.functions import composition as comp
from seamline.functions import text as T
from seamline.operators.dedup import keep_last
from seamline.schemas import CATALOG_COLUMNS, CATALOG_KEY
from seamline.session import scratch_path
from seamline.sources.tables import detail_rows

CRAWL_ORDER = ["run_id", "listing_pos", "variant_pos", "line_pos"]


def typed_detail(raw: DataFrame) -> DataFrame:
    """Raw rows with a digit-only article code, every column parsed and normalised.

    Keeps crawl positions and both composition texts for the later steps.
    """
    valid = raw.filter(T.is_digits("product_id"))
    return valid.select(
        F.col("product_id").try_cast("long").alias("product_id"),
        F.col("style_id").try_cast("long").alias("style_id"),
        F.col("color_id").try_cast("long").alias("color_id"),
        T.normalize_name("product_name").alias("product_name"),
        T.normalize_color("color_name").alias("color_name"),
        T.normalize_fit("fit").alias("fit"),
        T.parse_price("product_price").alias("product_price"),
        T.size_number("size").alias("size_number"),
        T.size_model("size").alias("size_model"),
        F.col("sustainable"),
        T.parse_stamp("scrapy_datetime").alias("scrapy_datetime"),
        F.col("product_category"),
        F.col("composition"),
        F.col("composition_raw"),
        *CRAWL_ORDER,
    )


_PAYLOAD = ["size_number", "size_model", "sustainable", "product_category"]


def clean_catalog(raw: DataFrame, mode: str = "positional") -> DataFrame:
    """The typed catalog: one row per catalog key, the last in crawl order.

    ``positional`` drops lines marked as parts and reads shares by position
    (the stored history's rule). ``named`` keeps the last shell or unlabelled
    line of each key (the last line when there is none, with null shares) and
    reads shares by fibre name from the labelled text.
    """
    typed = typed_detail(raw)
    order = [F.col(c) for c in CRAWL_ORDER]
    if mode == "positional":
        kept = typed.filter(~T.contains_any("composition", comp.PART_MARKERS))
        last = keep_last(kept, CATALOG_KEY, order, _PAYLOAD + ["composition"])
        shares = comp.positional_shares("composition")
    elif mode == "named":
        main = ~comp.is_part_line("composition_raw")
        last = keep_last(typed.withColumn("is_main", main), CATALOG_KEY,
                         [F.col("is_main")] + order,
                         _PAYLOAD + ["composition_raw", "is_main"])
        named = comp.named_shares("composition_raw")
        shares = {k: F.when(F.col("is_main"), v) for k, v in named.items()}
    else:
        raise ValueError(f"unknown composition mode: {mode!r}")
    return last.select(*[shares[c].alias(c) if c in shares else F.col(c)
                         for c in CATALOG_COLUMNS])


def clean_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw detail rows of ``data_dir`` with the positional share rule."""
    return clean_catalog(detail_rows(spark, data_dir), "positional")


def clean_catalog_named_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw detail rows of ``data_dir`` reading shares by fibre name."""
    return clean_catalog(detail_rows(spark, data_dir), "named")


def run_clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how many raw rows each cleaning step removes.

    ``n_final`` equals ``n_kept``: after one row per catalog key the rows are
    already distinct, because the key is part of every row.
    """
    raw = detail_rows(spark, data_dir)
    ok_id = T.is_digits("product_id")
    part = T.contains_any("composition", comp.PART_MARKERS)
    steps = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(~ok_id).alias("n_bad_id"),
        F.count_if(ok_id & part).alias("n_part"),
    )
    typed = typed_detail(raw).filter(~T.contains_any("composition", comp.PART_MARKERS))
    kept = (keep_last(typed, CATALOG_KEY, [F.col(c) for c in CRAWL_ORDER], ["run_id"])
            .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_kept")))
    out = steps.join(kept, "run_id", "left")
    n_kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("long")
    return out.select("run_id", "n_raw", "n_bad_id", "n_part", n_kept.alias("n_kept"),
                      n_kept.alias("n_final"))


def _reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def detail_row_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with the first validation rule they fail (null when none)."""
    pid = F.col("product_id")
    price_num = F.trim(F.replace(F.col("product_price"), F.lit("$"), F.lit(""))).try_cast("double")
    rules = [
        ("null_id", pid.isNull()),
        ("bad_id", ~F.coalesce(pid.rlike(r"^[0-9]{4,18}\z"), F.lit(False))),
        ("split_mismatch", ~F.coalesce(F.concat(F.col("style_id"), F.col("color_id")) == pid,
                                       F.lit(False))),
        ("bad_price", F.col("product_price").isNull() | price_num.isNull()),
        ("bad_stamp", T.parse_stamp("scrapy_datetime").isNull()),
    ]
    return raw.withColumn("reason", _reason(rules))


def quarantine_detail_rows(spark: SparkSession, data_dir: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Raw rows the cleaning would drop or could not type, each with its first
    failing rule. The rows are appended to the quarantine table at
    ``quarantine_path`` (default: a fresh folder under the checkpoint folder)."""
    raw = detail_rows(spark, data_dir)
    bad = (detail_row_reasons(raw).filter(F.col("reason").isNotNull())
           .select(*CRAWL_ORDER, "product_id", "product_price", "scrapy_datetime", "reason"))
    bad.write.mode("append").parquet(quarantine_path or scratch_path(spark, "detail_quarantine"))
    return bad


def count_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, and distinct article codes where a missing code counts as one."""
    raw = detail_rows(spark, data_dir)
    has_null = F.max(F.col("product_id").isNull().cast("int"))
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("product_id") + has_null).cast("long").alias("n_products"),
        (has_null == 1).alias("has_null"),
    )


def parse_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct composition line read both ways, by position and by name."""
    lines = (detail_rows(spark, data_dir).select("composition_raw")
             .filter(F.col("composition_raw").isNotNull()).distinct())
    pos = comp.positional_shares(comp.strip_labels("composition_raw"))
    named = comp.named_shares("composition_raw")
    return lines.select(
        "composition_raw",
        comp.line_label("composition_raw").alias("part"),
        *[pos[f].alias(f"pos_{f}") for f in comp.FIBRES],
        *[named[f].alias(f"named_{f}") for f in comp.FIBRES],
    )


def fibre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of each fibre and percent named in each distinct composition line."""
    lines = (detail_rows(spark, data_dir).select("composition_raw")
             .filter(F.col("composition_raw").isNotNull()).distinct())
    toks = lines.select("composition_raw",
                        comp.line_label("composition_raw").alias("part"),
                        F.explode(comp.fibre_tokens("composition_raw")).alias("t"))
    return toks.select("composition_raw", F.col("t.token_pos").alias("token_pos"), "part",
                       F.col("t.material").alias("material"),
                       (F.col("t.percent") / F.lit(100.0)).alias("share"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in crawl order (a per-partition top-n, then a merge)."""
    raw = detail_rows(spark, data_dir)
    return raw.orderBy(*CRAWL_ORDER, "exported_at").limit(n)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, rows exported more than a day after the run's stamp, the
    greatest delay in whole seconds and the last arrival."""
    raw = detail_rows(spark, data_dir)
    stamp = T.parse_stamp("scrapy_datetime")
    delay = F.floor(F.timestamp_diff("MICROSECOND", stamp, F.col("exported_at")) / F.lit(1000000))
    d = raw.select("run_id", "exported_at", delay.cast("long").alias("delay"))
    return d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("delay") > 86400).alias("n_late"),
        F.max("delay").alias("max_delay_s"),
        F.max("exported_at").alias("last_arrival"),
    )


def most_listed_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per run, the ``k`` article codes filling the most listing positions."""
    raw = detail_rows(spark, data_dir)
    cards = (raw.select("run_id", "listing_pos", "parent_id")
             .filter(F.col("parent_id").isNotNull()).distinct())
    per = cards.groupBy("run_id", "parent_id").agg(F.count(F.lit(1)).alias("n_cards"))
    w_rank = Window.partitionBy("run_id").orderBy(F.col("n_cards").desc(), F.col("parent_id"))
    ranked = per.withColumn("rank", F.row_number().over(w_rank)).filter(F.col("rank") <= k)
    totals = per.groupBy("run_id").agg(F.sum("n_cards").alias("total"))
    return ranked.join(totals, "run_id").select(
        "run_id", "rank", "parent_id", "n_cards",
        (F.col("n_cards") / F.col("total")).alias("share"))


# The cleaning stated in SQL: typed columns, the part filter, the last row per
# key in crawl order and shares by position.
_TYPED_SQL = r"""
typed AS (
  SELECT TRY_CAST(product_id AS BIGINT) AS product_id,
         TRY_CAST(style_id AS BIGINT) AS style_id,
         TRY_CAST(color_id AS BIGINT) AS color_id,
         replace(trim(lower(replace(product_name, '__', ' ')), 'WHITESPACE_CHARS'), ' ', '_')
           AS product_name,
         lower(translate(color_name, ' /', '__')) AS color_name,
         lower(replace(fit, ' ', '_')) AS fit,
         TRY_CAST(replace(product_price, '$', '') AS DOUBLE) AS product_price,
         TRY_CAST(nullif(regexp_extract(size, '(\d{3})cm', 1), '') AS INTEGER) AS size_number,
         nullif(regexp_extract(size, '\d+/\d+', 0), '') AS size_model,
         sustainable,
         CASE WHEN regexp_full_match(scrapy_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') END AS scrapy_datetime,
         product_category, composition, composition_raw,
         run_id, listing_pos, variant_pos, line_pos
  FROM detail_rows WHERE regexp_full_match(product_id, '[0-9]+')
)""".replace("WHITESPACE_CHARS", T.WHITESPACE)

_KEY_SQL = ("product_id, product_name, product_price, scrapy_datetime, style_id, color_id, "
            "color_name, fit")
_ORDER_SQL = ("run_id DESC, listing_pos DESC, variant_pos DESC, line_pos DESC, "
              "size_number DESC NULLS LAST, size_model DESC NULLS LAST, "
              "sustainable DESC NULLS LAST, product_category DESC NULLS LAST")


def _share_sql(tok: str) -> str:
    return f"(TRY_CAST(nullif(regexp_extract({tok}, '\\d+', 0), '') AS INTEGER) / 100)"


CLEAN_CATALOG_SQL = "WITH " + _TYPED_SQL + f""",
kept AS (
  SELECT * FROM typed
  WHERE NOT coalesce(contains(composition, 'Pocket lining:') OR contains(composition, 'Lining:')
                     OR contains(composition, 'Shell:') OR contains(composition, 'Pocket:'), false)
),
last AS (
  SELECT *, string_split(composition, ',') AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                                 ORDER BY {_ORDER_SQL}, composition DESC NULLS LAST) AS rn
    FROM kept) WHERE rn = 1
)
SELECT product_id, style_id, color_id, product_name, color_name, fit, product_price,
       size_number, size_model,
       CASE WHEN composition IS NULL THEN 0.0 ELSE {_share_sql('t[1]')} END AS cotton,
       CASE WHEN composition IS NULL THEN 0.0
            WHEN coalesce(contains(t[2], 'Polyester'), false) THEN {_share_sql('t[2]')}
            ELSE 0.0 END AS polyester,
       CASE WHEN composition IS NULL THEN 0.0
            WHEN coalesce(contains(t[2], 'Elastane'), false) THEN {_share_sql('t[2]')}
            WHEN t[3] IS NOT NULL THEN {_share_sql('t[3]')}
            ELSE 0.0 END AS elastane,
       CASE WHEN composition IS NULL THEN 0.0
            WHEN coalesce(contains(t[2], 'Elasterell'), false) THEN {_share_sql('t[2]')}
            ELSE 0.0 END AS elasterell,
       sustainable, scrapy_datetime, product_category
FROM last
"""

# Shares by fibre name of every distinct composition line.
_NAMED_LINES_SQL = r"""
lines AS (SELECT DISTINCT composition_raw AS line FROM detail_rows
          WHERE composition_raw IS NOT NULL),
toks AS (
  SELECT line, x, regexp_matches(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%') AS ok,
         lower(trim(regexp_extract(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%', 1))) AS material,
         TRY_CAST(regexp_extract(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%', 2) AS DOUBLE) AS pct
  FROM (SELECT line, unnest(string_split(regexp_replace(line, '^([^:%,]+): ', ''), ',')) AS x
        FROM lines)
),
named AS (
  SELECT line,
    sum(CASE WHEN ok AND contains(material, 'cotton') THEN pct ELSE 0.0 END) / 100.0 AS cotton,
    sum(CASE WHEN ok AND contains(material, 'polyester') THEN pct ELSE 0.0 END) / 100.0
      AS polyester,
    sum(CASE WHEN ok AND contains(material, 'elastane') THEN pct ELSE 0.0 END) / 100.0
      AS elastane,
    sum(CASE WHEN ok AND contains(material, 'elasterell') THEN pct ELSE 0.0 END) / 100.0
      AS elasterell
  FROM toks GROUP BY line
)"""

_IS_MAIN_SQL = ("NOT coalesce(nullif(regexp_extract(composition_raw, '^([^:%,]+): ', 1), '') "
                "IN ('Pocket lining', 'Lining', 'Pocket'), false)")

CLEAN_CATALOG_NAMED_SQL = "WITH " + _TYPED_SQL + ", " + _NAMED_LINES_SQL + f""",
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                                 ORDER BY is_main DESC, {_ORDER_SQL},
                                          composition_raw DESC NULLS LAST) AS rn
    FROM (SELECT *, {_IS_MAIN_SQL} AS is_main FROM typed)) WHERE rn = 1
)
SELECT product_id, style_id, color_id, product_name, color_name, fit, product_price,
       size_number, size_model,
       CASE WHEN is_main THEN n.cotton END AS cotton,
       CASE WHEN is_main THEN n.polyester END AS polyester,
       CASE WHEN is_main THEN n.elastane END AS elastane,
       CASE WHEN is_main THEN n.elasterell END AS elasterell,
       sustainable, scrapy_datetime, product_category
FROM last LEFT JOIN named n ON n.line = last.composition_raw
"""

PARSE_COMPOSITIONS_SQL = "WITH " + _NAMED_LINES_SQL + f""",
pos AS (
  SELECT line, nullif(regexp_extract(line, '^([^:%,]+): ', 1), '') AS part,
         string_split(replace(replace(replace(line, 'Pocket lining: ', ''), 'Shell: ', ''),
                              'Lining: ', ''), ',') AS t
  FROM lines
)
SELECT pos.line AS composition_raw, part,
       {_share_sql('t[1]')} AS pos_cotton,
       CASE WHEN coalesce(contains(t[2], 'Polyester'), false) THEN {_share_sql('t[2]')}
            ELSE 0.0 END AS pos_polyester,
       CASE WHEN coalesce(contains(t[2], 'Elastane'), false) THEN {_share_sql('t[2]')}
            WHEN t[3] IS NOT NULL THEN {_share_sql('t[3]')} ELSE 0.0 END AS pos_elastane,
       CASE WHEN coalesce(contains(t[2], 'Elasterell'), false) THEN {_share_sql('t[2]')}
            ELSE 0.0 END AS pos_elasterell,
       n.cotton AS named_cotton, n.polyester AS named_polyester,
       n.elastane AS named_elastane, n.elasterell AS named_elasterell
FROM pos JOIN named n ON n.line = pos.line
"""

FIBRE_TOKENS_SQL = r"""
WITH lines AS (SELECT DISTINCT composition_raw AS line FROM detail_rows
               WHERE composition_raw IS NOT NULL),
toks AS (
  SELECT line, nullif(regexp_extract(line, '^([^:%,]+): ', 1), '') AS part,
         unnest(string_split(regexp_replace(line, '^([^:%,]+): ', ''), ',')) AS x,
         unnest(range(len(string_split(regexp_replace(line, '^([^:%,]+): ', ''), ','))))
           AS token_pos
  FROM lines
)
SELECT line AS composition_raw, CAST(token_pos AS INTEGER) AS token_pos, part,
       lower(trim(regexp_extract(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%', 1))) AS material,
       TRY_CAST(regexp_extract(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%', 2) AS DOUBLE) / 100.0
         AS share
FROM toks WHERE regexp_matches(x, '^\s*(\S.*?)\s+(\d+(?:\.\d+)?)\s*%')
"""

COUNT_DISTINCT_PRODUCTS_SQL = """
SELECT run_id, count(*) AS n_rows,
       count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
         AS n_products,
       bool_or(product_id IS NULL) AS has_null
FROM detail_rows GROUP BY run_id
"""

LATE_ARRIVALS_SQL = r"""
WITH s AS (
  SELECT run_id, exported_at,
         CASE WHEN regexp_full_match(scrapy_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') END AS stamp
  FROM detail_rows),
d AS (SELECT run_id, exported_at,
             CAST(floor(date_diff('microsecond', stamp, exported_at) / 1000000) AS BIGINT) AS delay
      FROM s)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 86400) AS n_late,
       max(delay) AS max_delay_s, max(exported_at) AS last_arrival
FROM d GROUP BY run_id
"""

MOST_LISTED_ARTICLES_SQL = """
WITH c AS (SELECT DISTINCT run_id, listing_pos, parent_id FROM detail_rows
           WHERE parent_id IS NOT NULL),
p AS (SELECT run_id, parent_id, count(*) AS n_cards FROM c GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY n_cards DESC, parent_id)
                     AS INTEGER) AS rank,
             sum(n_cards) OVER (PARTITION BY run_id) AS total
      FROM p)
SELECT run_id, rank, parent_id, n_cards, n_cards / total AS share FROM r WHERE rank <= 10
"""

PREVIEW_SQL = """
SELECT * FROM detail_rows
ORDER BY run_id, listing_pos, variant_pos, line_pos, exported_at LIMIT 5
"""

QUARANTINE_DETAIL_ROWS_SQL = r"""
WITH r AS (
  SELECT *, CASE
    WHEN product_id IS NULL THEN 'null_id'
    WHEN NOT regexp_full_match(product_id, '[0-9]{4,18}') THEN 'bad_id'
    WHEN NOT coalesce(concat(style_id, color_id) = product_id AND style_id IS NOT NULL
                      AND color_id IS NOT NULL, false) THEN 'split_mismatch'
    WHEN product_price IS NULL
      OR TRY_CAST(trim(replace(product_price, '$', '')) AS DOUBLE) IS NULL THEN 'bad_price'
    WHEN NOT coalesce(regexp_full_match(scrapy_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      AND try_strptime(scrapy_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
      THEN 'bad_stamp'
  END AS reason
  FROM detail_rows)
SELECT run_id, listing_pos, variant_pos, line_pos, product_id, product_price, scrapy_datetime,
       reason
FROM r WHERE reason IS NOT NULL
"""

RUN_CLEAN_STATS_SQL = "WITH " + _TYPED_SQL + f""",
steps AS (
  SELECT run_id, count(*) AS n_raw,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(product_id, '[0-9]+'), false))
           AS n_bad_id,
         count(*) FILTER (WHERE coalesce(regexp_full_match(product_id, '[0-9]+'), false)
           AND coalesce(contains(composition, 'Pocket lining:') OR contains(composition, 'Lining:')
                        OR contains(composition, 'Shell:') OR contains(composition, 'Pocket:'),
                        false)) AS n_part
  FROM detail_rows GROUP BY run_id),
kept AS (
  SELECT run_id, count(*) AS n_kept FROM (
    SELECT run_id, row_number() OVER (PARTITION BY {_KEY_SQL}
                                      ORDER BY {_ORDER_SQL}) AS rn
    FROM typed
    WHERE NOT coalesce(contains(composition, 'Pocket lining:') OR contains(composition, 'Lining:')
                       OR contains(composition, 'Shell:') OR contains(composition, 'Pocket:'),
                       false)) WHERE rn = 1 GROUP BY run_id)
SELECT s.run_id, n_raw, n_bad_id, n_part, coalesce(n_kept, 0) AS n_kept,
       coalesce(n_kept, 0) AS n_final
FROM steps s LEFT JOIN kept k ON k.run_id = s.run_id
"""
