"""Text statistics and a learned decision list that tells good text from bad.

``text_stats`` measures every text with built-in functions.  ``learn_rules``
covers the badly rated texts one rule at a time: it grows a conjunction of
thresholds by precision on two thirds of the labelled rows, prunes it
on the rest, keeps it only if it stays precise there, and goes on with the
texts that no rule covers yet.  Each step is one aggregate over binned
statistics, so the driver sees only counts per bin.  The result is an ordered
list of conditions that ``decision`` turns into one CASE expression.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metacohort.llm.text import SPACE, SPACED_WORD, read_table, spaced_words
from metacohort.sources.scratch import materialize

#: What the rules may test: a name and its SQL over the columns of ``text_stats``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


#: Longer texts leave too few bits for a window's hash beside its place.
MAX_PACKED_WORDS = 100_000


@dataclass(frozen=True)
class Test:
    """One threshold: ``feature <= limit``, or ``> limit`` when ``above``."""

    feature: str
    above: bool
    limit: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.limit!r}D"


def _windows(words: Column) -> tuple[Column, Column, Column]:
    """The three-word windows of a text, sorted by content, the bits that hold a place, and the windows of a long text.

    A window's hash and its place share one number, so that one sort of plain
    numbers brings equal windows together; the place takes only the bits that
    this text needs, the hash all others.  The windows of a text of more than
    ``MAX_PACKED_WORDS`` words keep the whole hash, with the place beside it.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
    places = F.sequence(F.lit(0), n - 3)
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    packed = F.transform(places, lambda i: F.call_function("shiftleft", window(i), bits).bitwiseOR(i.cast("long")))
    whole = F.transform(places, lambda i: F.struct(window(i).alias("window"), i.cast("long").alias("place")))
    return F.when((n >= 3) & (n <= MAX_PACKED_WORDS), F.sort_array(packed)), bits, F.when(n > MAX_PACKED_WORDS, F.sort_array(whole))


def text_stats(docs: DataFrame) -> DataFrame:
    """Counts for every text of ``docs`` (``doc_id``, ``text``): one row per input row.

    A null or empty text has all counts 0.  Other columns of ``docs`` are left
    out, so their names cannot clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: line.rlike(SPACED_WORD)
    base = docs.select(
        "doc_id",
        spaced_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.char_length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_upper"),
    )
    packed, bits, whole = _windows(F.col("words"))
    counts = [F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
              (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    kept = ["doc_id", "word_chars", "n_symbols", "n_exclamations", "n_upper"]
    windows = base.select(*kept, *counts, packed.alias("packed"), bits.alias("bits"), whole.alias("whole"))
    window = lambda x: F.call_function("shiftright", x, F.col("bits"))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    twice = lambda rows, window: F.filter(
        rows,
        lambda x, k: ((k > 0) & (window(x) == window(F.get(rows, F.greatest(k - 1, F.lit(0)))))) | F.coalesce(window(x) == window(F.get(rows, k + 1)), F.lit(False)),
    )
    repeated = F.coalesce(F.transform(twice("packed", window), place), F.transform(twice("whole", lambda x: x["window"]), lambda x: x["place"]))
    starts = windows.select(*kept, "n_words", "n_lines", "n_dup_lines", F.sort_array(repeated).alias("starts"))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda a, s: F.struct((a["n"] + F.least(F.lit(3).cast("long"), s - a["last"])).alias("n"), s.alias("last")),
        lambda a: a["n"],
    )
    return starts.select(*kept, "n_words", "n_lines", "n_dup_lines", F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def _counts(rows: DataFrame, tests: list[Test], cuts: dict[str, list[float]]) -> dict:
    """Per fold, feature and bin, how many good and bad rows meet all ``tests``."""
    bins = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"bin_{f}").alias("bin")) for f in cuts])
    met = rows.where(" AND ".join(_binned(t, cuts) for t in tests) or "true")
    found = met.select("bad", "grows", F.explode(bins).alias("b")).groupBy("grows", "b.feature", "b.bin", "bad").count()
    out: dict = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in found.collect():
        out[r["grows"], r["feature"]][r["bin"]][r["bad"]] += r["count"]
    return out


def _binned(test: Test, cuts: dict[str, list[float]]) -> str:
    """``test`` over the bin column: bin k holds the values above k of the cuts."""
    k = cuts[test.feature].index(test.limit)
    return f"bin_{test.feature} {'>' if test.above else '<='} {k}"


def _split(bins: dict, cuts: list[float], feature: str):
    """(bad, good) rows met by either side of every cut."""
    total = [sum(v[c] for v in bins.values()) for c in (0, 1)]
    below = [0, 0]
    for k, cut in enumerate(cuts):
        below = [below[c] + bins.get(k, [0, 0])[c] for c in (0, 1)]
        yield Test(feature, False, cut), below[1], below[0]
        yield Test(feature, True, cut), total[1] - below[1], total[0] - below[0]


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_tests: int = 3, n_cuts: int = 40, min_precision: float = 0.95, min_rows: int = 5
) -> list[list[Test]]:
    """Rules for rows with ``quality`` 0, from ``text_stats`` columns plus ``doc_id`` and ``quality``.

    Rows without a label are ignored; without good and bad rows there are no
    rules.  ``min_precision`` is the share of bad rows among those that a rule
    covers, on the rows kept for pruning.
    """
    values = labelled.where("quality IS NOT NULL").selectExpr(
        "CASE WHEN quality = 0 THEN 1 ELSE 0 END AS bad", "pmod(xxhash64(doc_id), 3) > 0 AS grows",
        *[f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items()],
    )
    values = materialize(values, "rule_values")
    at = [k / n_cuts for k in range(n_cuts)]
    # cuts of the bad and of the good rows: the smaller class gets its own limits
    found = values.groupBy("bad").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in FEATURES]).collect()
    if len(found) < 2:
        return []
    cuts = {f: sorted({v for r in found for v in r[f] or []}) for f in FEATURES}
    bin_of = lambda f: F.size(F.filter(F.lit(cuts[f]), lambda c: c < F.col(f)))
    left = materialize(values.select("bad", "grows", *[bin_of(f).alias(f"bin_{f}") for f in FEATURES]), "rule_bins")
    rules: list[list[Test]] = []
    while len(rules) < max_rules:
        rule: list[Test] = []
        on_prune: list[tuple[int, int]] = []
        counts = _counts(left, [], cuts)
        for _ in range(max_tests):
            first = counts[True, next(iter(cuts))]
            bad, good = (sum(v[c] for v in first.values()) for c in (1, 0))
            if not bad or not good:
                break
            share = bad / (bad + good)
            # precision, drawn towards the share of bad rows while a test covers few
            purity = lambda b, g: (b + 2 * share) / (b + g + 2)
            options = [(purity(b, g), b, t) for f in cuts for t, b, g in _split(counts[True, f], cuts[f], f) if b >= min_rows]
            best = max(options, key=lambda x: x[:2], default=None)
            if not best or best[0] <= purity(bad, good) + 1e-9:
                break
            test = best[2]
            rule.append(test)
            on_prune.append(next((b, g) for t, b, g in _split(counts[False, test.feature], cuts[test.feature], test.feature) if t == test))
            counts = _counts(left, rule, cuts)
        if not rule:
            break
        worth = [(b - g) / (b + g) if b + g else -1.0 for b, g in on_prune]
        keep = worth.index(max(worth)) + 1
        bad, good = on_prune[keep - 1]
        if bad < (bad + good) * min_precision or bad == 0:
            break
        rules.append(rule[:keep])
        left = left.where("NOT (" + " AND ".join(_binned(t, cuts) for t in rule[:keep]) + ")")
    return rules


def decision(rules: list[list[Test]]) -> str:
    """The rules as one SQL expression over ``text_stats`` columns: true for texts to keep."""
    cases = " ".join(f"WHEN {' AND '.join(t.sql() for t in rule)} THEN false" for rule in rules)
    return f"CASE {cases} ELSE true END" if rules else "true"


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, whether fixed limits reject it, and the decision list's verdict."""
    stats = materialize(text_stats(read_table(spark, tables_dir, "documents")), "text_stats")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    verdict = decision(learn_rules(stats.join(labels, "doc_id")))
    failed = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return stats.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{failed} AS base_failed", f"NOT {failed} AND {verdict} AS kept",
    )
