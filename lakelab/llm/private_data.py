"""Personal data and credentials in texts, found with column expressions and boosted trees.

Generators propose spans with high recall: patterns for e-mail addresses, IP addresses,
card numbers and phone numbers, and every long token with letters and digits. Checks on the
format (number ranges, check digits, lengths) settle the first four kinds. Tokens are
judged by gradient-boosted trees over their format and the characters before them. The
trees learn from the corpus itself: settled spans and tokens named by a word such as
"password" are examples of private data, spans that fail their check and other long tokens
are counterexamples. All spans of the corpus serve as examples; half of them grow the trees,
the others set the threshold.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakelab.llm.components import stored
from lakelab.session import prepare
from lakelab.sources.tables import read_table

_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive forms match what the plain ones do, without going back over long runs of characters.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+",
}
BASE = ("email", "ip", "card", "phone")
_NAMED = r"(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key|auth)[\"' ]*[=:][\"' ]*$"
_KEY_PREFIX = r"^(?:AKIA|ASIA|ghp_|xox[a-z]|sk_live_)"  # well-known beginnings of access keys
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
FEATURES = ("length", "digits", "capitals", "lower", "marks", "hex", "named", "assigned", "before_digit", "variety")


def _matches(text: Column, pattern: str) -> Column:
    """array of (start, end, value, before) of all matches; offsets are in characters, the end exclusive."""
    found = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))
    empty = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)")

    def placed(f: Column) -> Column:
        def add(state: Column, k: Column) -> Column:
            gap, hit = f.gaps[k], f.hits[k]
            start = state.at + F.char_length(gap)
            end = start + F.char_length(hit)
            row = F.struct(start.alias("start"), end.alias("end"), hit.alias("value"), F.right(gap, F.lit(24)).alias("before"))
            return F.struct(end.alias("at"), F.concat(state.out, F.array(row)).alias("out"))
        return F.aggregate(F.sequence(F.lit(0), F.size(f.hits) - 1), F.struct(F.lit(0).alias("at"), empty.alias("out")), add,
                           lambda s: s.out)
    # The one-element array makes Spark search the text once, not once for each match
    return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(F.array(found), placed)[0]).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(total: Column, k: Column) -> Column:
        d = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), weigh) % 10 == 0


def _sound(kind: str, value: Column) -> Column:
    """Whether a match passes the check of its kind."""
    n = F.char_length(_digits(value))
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"))
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, row, email, ip, card, phone, secret): all proposed spans of every row, without its text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cheap = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,value:string,before:string>>)")
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), *(
        F.when(cheap[k], _matches(text, p)).otherwise(none).alias(k) if k in cheap else _matches(text, p).alias(k)
        for k, p in PATTERNS.items()))


def _featured(spans: DataFrame) -> DataFrame:
    """Format and context features of spans (value, before, ...)."""
    value, size = F.col("value"), F.char_length("value")

    def share(kept: str) -> Column:
        return F.char_length(F.regexp_replace(value, f"[^{kept}]", "")) / size
    return spans.withColumns({
        "length": F.least(size, F.lit(80)), "digits": share("0-9"), "capitals": share("A-Z"), "lower": share("a-z"),
        "marks": 1 - share("A-Za-z0-9"), "hex": F.regexp_like(value, F.lit("^[0-9a-f]+$")).cast("int"),
        "named": F.regexp_like("before", F.lit(_NAMED)).cast("int"),
        "assigned": F.regexp_like("before", F.lit("[=:][\"' ]*$")).cast("int"),
        "before_digit": F.regexp_like("before", F.lit("[0-9][^a-z]*$")).cast("int"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size})


def _exploded(found: DataFrame, *kinds: str) -> DataFrame:
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value"),
            s.before.alias("before"), _sound(kind, s.value).alias("sound")))
    spans = F.flatten(F.array(*map(named, kinds)))
    return found.select("row", F.explode(spans).alias("s")).select("row", "s.*")


def _secrets(found: DataFrame) -> DataFrame:
    """(row, secrets): the tokens that the trees take for credentials, per row."""
    named = F.regexp_like("before", F.lit(_NAMED)) | F.regexp_like("value", F.lit(_KEY_PREFIX))
    label = F.when(F.col("kind") == "secret", named).otherwise(F.col("sound")).cast("double")
    spans = _exploded(found, *PATTERNS)
    shown = _featured(spans.withColumn("half", F.pmod(F.xxhash64("value", "before"), F.lit(2)))).withColumn("label", label)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    # Spans that look alike are one example with their number as its weight
    shown = stored(shown.groupBy("half", "kind", "label", *FEATURES).agg(F.count("*").alias("weight")), "examples")
    tokens = _featured(_exploded(found, "secret").select("row", "start", "end", "value", "before")).withColumn("named_now", named)
    fit, test = shown.where("half = 0"), shown.where("half = 1")
    if fit.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=8, maxDepth=4, seed=3, weightCol="weight").fit(vector.transform(fit))

        def judged(rows: DataFrame) -> DataFrame:
            return trees.transform(vector.transform(rows)).withColumn("p", vector_to_array("probability")[1])
        worst = judged(test).where("label = 0 AND kind = 'secret'").agg(F.percentile("p", 0.995, F.col("weight"))).first()[0]
        tokens = judged(tokens).where((F.col("p") > max(0.5, worst or 0.0)) | F.col("named_now"))
    else:
        tokens = tokens.where("named_now")
    return tokens.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("secrets"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """(doc_id, row, email, ip, card, phone, secret) for every row of ``docs`` (doc_id, text, ...).

    Each of the five columns is an array of (start, end) in characters, in text order. Spans of
    one kind never overlap; spans of different kinds may. Null and empty texts have none.
    Rows that repeat an id are searched one by one. ``row`` numbers the rows of one call.
    """
    found = stored(candidates(docs), "candidates")

    def sound(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda s: _sound(kind, s.value)), lambda s: F.struct(
            s.start.alias("start"), s.end.alias("end"))).alias(kind)
    none = F.expr("CAST(array() AS array<struct<start:int,end:int>>)")
    return found.select("doc_id", "row", *map(sound, BASE)).join(_secrets(found), "row", "left").withColumn(
        "secret", F.coalesce("secrets", none)).drop("secrets")


def redact_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span of ``text`` replaced by its kind in angle brackets; other columns stay.

    Overlapping spans are replaced together under the name of the first. A null text stays null.
    """
    kept = stored(docs.select(F.struct(*docs.columns).alias("own"), F.monotonically_increasing_id().alias("place")), "texts")
    spans = find_private_data(kept.select(F.col("place").alias("doc_id"), "own.text"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind")))
    every = F.array_sort(F.flatten(F.array(*map(named, PATTERNS))))
    spans = spans.select(F.col("doc_id").alias("place"), every.alias("spans")).where(F.size("spans") > 0)

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("own.text"), state.at + 1, s.start - state.at)
        return F.when(s.start < state.at, F.struct(F.greatest(state.at, s.end).alias("at"), state.out.alias("out"))).otherwise(
            F.struct(s.end.alias("at"), F.concat(state.out, F.array(gap, F.concat(F.lit("<"), s.kind, F.lit(">")))).alias("out")))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out"))
    text = F.aggregate("spans", start, cut, lambda s: F.concat(
        F.array_join(s.out, ""), F.substring(F.col("own.text"), s.at + 1, F.char_length("own.text"))))
    text = F.when(F.col("spans").isNull(), F.col("own.text")).otherwise(text)
    return kept.join(spans, "place", "left").select(F.col("own").withField("text", text).alias("own")).select("own.*")


def find_private_data_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much personal data it holds, a digest of the checked spans, and all spans."""
    prepare(spark)
    found = find_private_data(read_table(spark, folder, "documents"))

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start.cast("string"), s.end.cast("string")))

    def written(*kinds: str) -> Column:
        return F.array_join(F.flatten(F.array(*map(listed, kinds))), ",")
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE),
                        F.sha2(written(*BASE).cast("binary"), 256).alias("base_sha256"), written(*PATTERNS).alias("spans"))
