"""Rule-based quality filter that also judges whole hosts.

Each document is measured by a few counts over its words and lines. How often a host's documents
break each rule is shrunk towards the rate of all hosts, so a host with a handful of documents is
not condemned by one bad page, and a host that mostly publishes junk is dropped as a whole.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakreel.llm.tables import broadcast_if_small, read

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MAX_HOST_RATE = 0.5

RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "10 * n_symbols > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}


def _repeat_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs more than once in ``grams`` (a column, one hash per position)."""
    def covered(order: Column) -> Column:
        twice = F.filter(order, lambda x, i: (F.get(order, i + 1)["gram"] == x["gram"]) | (
            (i > 0) & (F.get(order, F.greatest(i - 1, F.lit(0)))["gram"] == x["gram"])))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    def total(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x)

    # transform over a one-element array evaluates the inner array once and names it
    order = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    positions = F.transform(F.array(order), covered)
    found = F.get(F.transform(positions, total), F.lit(0))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(found)


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Count words, characters, symbols and repeats of every text.

    Returns ``row`` (the columns named in ``keep``, or all, as a struct, so no input name can clash)
    and the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and
    ``n_repeat_words``. A null or blank text has zero of everything. The result is checkpointed: the
    counts serve both the hosts and the documents, and a filter on them would otherwise be merged into
    the expressions above and repeat them for every word.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    bare = F.translate("text", SPACES, "")
    base = docs.select(F.struct(*(keep or docs.columns)).alias("row"), body.alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+", -1))
    counted = base.select(
        "row",
        F.length(bare).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    grams = F.when(F.size("words") < WINDOW, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(WINDOW)))))
    hashed = counted.select(
        "row", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), grams.alias("grams"))
    return hashed.select("row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                         _repeat_words(F.col("grams")).alias("n_repeat_words")).checkpoint()


def host_verdicts(measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Judge every host by its share of documents that break a rule.

    For each rule the hosts' failure rates give a beta prior by their mean and variance; a host's
    rate is its failures plus the prior's, over its documents plus the prior's. Returns ``host``,
    ``n_docs``, one shrunk rate per rule, and ``host_ok``: no rate above ``max_rate``. Documents
    without a host are not counted.
    """
    named = measured.where(F.col("row")[host].isNotNull())
    hosts = named.groupBy(F.col("row")[host].alias("host")).agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items())).checkpoint()
    rates = {name: F.col(name) / F.col("n_docs") for name in RULES}
    prior = hosts.agg(*(f(r).alias(f"{f.__name__}_{n}") for n, r in rates.items() for f in (F.avg, F.var_pop))).first()
    shrunk = []
    for name in RULES:
        mean, spread = prior[f"avg_{name}"] or 0.0, prior[f"var_pop_{name}"] or 0.0
        weight = max(1.0, mean * (1 - mean) / spread - 1) if spread else 1.0
        shrunk.append(((F.col(name) + mean * weight) / (F.col("n_docs") + weight)).alias(name))
    return hosts.select("host", "n_docs", *shrunk).withColumn("host_ok", F.greatest(*RULES) <= max_rate)


def judge(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Join host verdicts back to measured documents.

    Adds ``base_failed`` (too short or repetitive) and ``kept``: neither failed itself nor from a
    rejected host. A document without a host is judged on its own.
    """
    rejected = broadcast_if_small(hosts.where("NOT host_ok").select("host").checkpoint()).withColumn("bad", F.lit(True))
    failed = F.expr(f"({RULES['too_short']}) OR ({RULES['repetitive']})")
    return (measured.withColumn("base_failed", failed)
            .join(rejected, F.col("row")[host] == F.col("host"), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull()).drop("host", "bad"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass their own rules and whose host passes; columns and repeated rows unchanged."""
    measured = measure(docs)
    return judge(measured, host_verdicts(measured)).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document of ``documents``."""
    measured = measure(read(spark, root, "documents"), keep=["doc_id", "source"])
    return judge(measured, host_verdicts(measured)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
