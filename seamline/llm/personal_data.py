"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed forms come first. They also serve as seeds for finding numbers and addresses written
in other forms: the word and the two words in front of a seed are patterns, other numbers
or written-out addresses after the same words are their instances. Confidence travels over this
graph until it settles: a pattern is worth what its instances are worth, and a number what its patterns are worth. A number
or address behind a pattern with enough different seeds and high confidence is personal
data too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.llm.frames import free_name, stored, table

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Matches are the leftmost ones that don't overlap. Runs that can't be matched in part are
# taken whole, so that long runs of letters or digits take linear time.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A number of at least seven digits that stands alone.
OTHER_NUMBER = r"(?<![0-9A-Za-z+.@(-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z@])"
_DOT = r"(?:\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+|\s++dot\s++)"
_SIGN = r"(?:\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+|\s++@\s*+|@\s++)"
_NAME, _LABEL = "[A-Za-z0-9._%+-]++", "[A-Za-z0-9-]++"
# What can be an identifier in another form: numbers, and addresses such as "name at host dot com".
# Between plain words, "at" needs a written-out dot after it.
CANDIDATES = {
    "other": OTHER_NUMBER,
    "written_email": rf"(?i)(?<![A-Za-z0-9._%+-]){_NAME}(?:{_DOT}{_NAME}){{0,4}}+(?:{_SIGN}{_LABEL}(?:(?:\.|{_DOT}){_LABEL})++"
                     rf"|\s++at\s++{_LABEL}(?:\.{_LABEL})*+(?:{_DOT}{_LABEL}(?:\.{_LABEL})*+)++)",
    "written_ip": rf"(?i)(?<![0-9.])[0-9]{{1,3}}+(?:(?:\.|{_DOT}|\s++\.\s++)[0-9]{{1,3}}+){{3}}(?![0-9])",
}
# Kinds and candidates, in order, that can be the same thing: e-mail, IP address or number.
_FAMILIES = (0, 1, 2, 2, 2, 0, 1)
# The two words before an identifier, and the last one alone.
_LEADS = (r"([^\s]{1,40}\s+[^\s]{1,40})\s*$", r"([^\s]{1,40})\s*$")

# Confidence has settled when no pattern gains more than this in a round.
SETTLED = 0.01
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.7
# Characters in front of an identifier that hold its leads, and how many matches are listed at a time,
# as an array is copied whenever it grows.
BEFORE, AT_ONCE = 82, 256
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda found: _is_valid(kind, found["value"])


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15), "other": F.lit(True), "written_email": F.lit(True),
            "written_ip": value.rlike("[^0-9.]") & F.regexp_replace(value, "[^0-9]+", ".").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")}[kind]


def find_forms(df: DataFrame, text_col: str, into: str) -> DataFrame:
    """``df`` with one array column ``{into}_{kind}`` for each kind and each of the
    candidates: start, end, value and the text before. Places are characters from 0; ends are exclusive."""
    text = free_name(df, f"{into}_text")
    df = df.withColumn(text, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")))
    digits = free_name(df, f"{into}_digits")
    df = df.withColumn(digits, F.col(text).rlike("[0-9]"))
    needs = {"email": F.contains(F.col(text), F.lit("@")), "phone": F.col(digits) & F.contains(F.col(text), F.lit("+")),
             "written_email": F.col(text).rlike(r"(?i)\sdot\s|[\[({<]\s*+(?:at|@)\s*+[\])}>]|\s@|@\s")}
    for kind, form in {**FORMS, **CANDIDATES}.items():
        matches, gaps, found = free_name(df, f"{into}_matches"), free_name(df, f"{into}_gaps"), f"{into}_{kind}"
        df = df.withColumn(matches, F.when(needs.get(kind, F.col(digits)), F.regexp_extract_all(text, F.lit(form), F.lit(0))))
        df = df.withColumn(gaps, F.when(F.size(matches) > 0, F.split(text, form, -1)))
        # Matches and the gaps between them take turns, so a running length gives the places.
        df = df.withColumn(found, F.when(F.size(matches) > 0, F.expr(f"""
            aggregate(sequence(0, cast((size({matches}) - 1) div {AT_ONCE} AS int)),
                array(named_struct('at', 0, 'tail', '', 'found', cast(array() AS {_FOUND}))),
                (parts, part) -> concat(parts, array(aggregate(slice({matches}, part * {AT_ONCE} + 1, {AT_ONCE}),
                    named_struct('n', part * {AT_ONCE}, 'at', element_at(parts, -1).at, 'tail', element_at(parts, -1).tail,
                        'found', cast(array() AS {_FOUND})),
                    (a, m) -> named_struct('n', a.n + 1, 'at', a.at + length({gaps}[a.n]) + length(m),
                        'tail', right(concat(a.tail, {gaps}[a.n], m), {BEFORE}),
                        'found', concat(a.found, array(named_struct('start', a.at + length({gaps}[a.n]),
                            'end', a.at + length({gaps}[a.n]) + length(m), 'value', m,
                            'before', right(concat(a.tail, {gaps}[a.n]), {BEFORE}))))),
                    a -> named_struct('at', a.at, 'tail', a.tail, 'found', a.found)))),
                parts -> flatten(transform(parts, part -> part.found)))"""))
            .otherwise(F.expr(f"cast(array() AS {_FOUND})")))
        df = df.withColumn(found, F.filter(found, _valid(kind))).drop(matches, gaps)
    return df.drop(text, digits)


def _with_leads(found: DataFrame) -> DataFrame:
    """All identifiers of a row in one array, with the words before them."""
    def described(number: int) -> Callable[[Column], Column]:
        def of(x: Column) -> Column:
            leads = F.array(*(F.lower(F.regexp_extract(x["before"], lead, 1)) for lead in _LEADS))
            return F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end"),
                            leads.alias("leads"), F.lower(x["value"]).alias("value"))
        return of

    listed = [F.transform(f"found_{kind}", described(i)) for i, kind in enumerate((*KINDS, *CANDIDATES))]
    return found.withColumn("found", F.array_sort(F.concat(*listed)))


def _family(kind: str) -> Column:
    return F.get(F.array(*map(F.lit, _FAMILIES)), F.col(kind))


def confident_patterns(seen: DataFrame, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE,
                       settled: float = SETTLED) -> DataFrame:
    """``(lead, family, kind, confidence)`` of the patterns that reveal identifiers, from
    ``seen(lead, value, kind)`` where kinds from 4 are candidates of unknown nature.

    Values count once per pattern, so copies of a text add no confidence."""
    edges = stored(seen.filter("lead <> ''").distinct().withColumn("family", _family("kind")), "identifier-graph")
    known = edges.filter(F.col("kind") < len(KINDS))
    patterns = (known.groupBy("lead", "family", "kind").agg(F.count("*").alias("seeds"))
                .join(edges.groupBy("lead", "family").agg(F.count("*").alias("instances")), ["lead", "family"])
                .filter(F.col("seeds") >= min_seeds))
    unknown = edges.filter(F.col("kind") >= len(KINDS)).select("lead", "family", "value")
    scored = patterns.withColumn("confidence", F.col("seeds") / (F.col("instances") + 1))
    # Confidence only grows and each pattern passes on less than it gets, so this ends.
    while True:
        values = (unknown.join(scored.select("lead", "family", "kind", "confidence"), ["lead", "family"])
                  .groupBy("value", "family", "kind").agg(F.avg("confidence").alias("worth")))
        gained = unknown.join(values, ["value", "family"]).groupBy("lead", "family", "kind").agg(F.sum("worth").alias("gained"))
        before = scored.select("lead", "family", "kind", F.col("confidence").alias("before"))
        scored = stored(patterns.join(gained, ["lead", "family", "kind"], "left").join(before, ["lead", "family", "kind"]).withColumn(
            "confidence", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("instances") + 1))
            .select("lead", "family", "kind", "confidence", "before"), "pattern-scores")
        if scored.filter(F.col("confidence") > F.col("before") + settled).isEmpty():
            return scored.filter(F.col("confidence") >= min_confidence).drop("before")


def _free_candidates(found: DataFrame) -> DataFrame:
    """One row per candidate that overlaps none of its text's fixed forms, which own what lies in them."""
    fixed = F.col("x.kind") < len(KINDS)
    text = Window.partitionBy("doc_id", "text_hash")
    end_before = F.max(F.when(fixed, F.col("x.end"))).over(text.orderBy("x.start"))
    start_after = F.min(F.when(fixed, F.col("x.start"))).over(text.orderBy(F.desc("x.start")))
    return (found.filter(F.exists("found", lambda x: x["kind"] >= len(KINDS)))
            .select("doc_id", "text_hash", F.explode("found").alias("x"))
            .select("doc_id", "text_hash", "x", end_before.alias("end_before"), start_after.alias("start_after"))
            .filter(~fixed & ~F.coalesce(F.col("end_before") > F.col("x.start"), F.lit(False))
                    & ~F.coalesce(F.col("start_after") < F.col("x.end"), F.lit(False))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` and two arrays of (start, kind, end),
    sorted: ``base`` for the fixed forms and ``spans`` with what patterns add.

    ``kind`` is a place in ``KINDS``. Null and empty texts hold nothing. Rows that repeat a
    document have the same spans; documents under one id are told apart by their text."""
    given = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _with_leads(find_forms(given, "text", "found"))
    found = stored(found.select("doc_id", F.xxhash64("text").alias("text_hash"), "found"), "identifiers")
    each = found.select(F.explode("found").alias("x"))
    patterns = confident_patterns(each.select(F.explode("x.leads").alias("lead"), "x.value", "x.kind"))
    candidates = _free_candidates(found).select(
        "doc_id", "text_hash", "x.start", "x.end", _family("x.kind").alias("family"), F.explode("x.leads").alias("lead"))
    new = (candidates.join(patterns, ["lead", "family"]).groupBy("doc_id", "text_hash", "start", "end")
           .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")).groupBy("doc_id", "text_hash")
           .agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
           .withColumnsRenamed({"doc_id": "new_id", "text_hash": "new_hash"}))
    base = F.transform(F.filter("found", lambda x: x["kind"] < len(KINDS)),
                       lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    return (found.join(new, F.col("doc_id").eqNullSafe(F.col("new_id")) & (F.col("text_hash") == F.col("new_hash")), "left")
            .select("doc_id", "text_hash", base.alias("base"), "new")
            .select("doc_id", "text_hash", "base", F.array_sort(F.concat("base", F.coalesce("new", F.slice("base", 1, 0)))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or group of overlapping spans, replaced by its kind."""
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start,
        lambda a, x: F.struct(
            F.greatest(a["at"], x["end"]).alias("at"),
            F.when(x["start"] < a["at"], a["out"]).otherwise(
                F.concat(a["out"], F.substr(text, a["at"] + 1, x["start"] - a["at"]), F.get(names, x["kind"]))).alias("out")),
        lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``. All rows and
    columns stay; null texts stay null."""
    spans = (find_personal_data(docs, id_col, text_col).filter(F.size("spans") > 0)
             .groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans")))
    names = [free_name(docs, n) for n in ("span_id", "span_hash", "spans")]
    spans = spans.toDF(*names)
    matched = docs.join(spans, docs[id_col].eqNullSafe(spans[names[0]]) & (F.xxhash64(docs[text_col]) == spans[names[1]]), "left")
    clean = F.when(F.col(names[2]).isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col(names[2])))
    return matched.withColumn(text_col, clean).drop(*names)


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the fixed forms, and all
    spans as ``kind:start:end``."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
