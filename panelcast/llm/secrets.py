"""Secrets in texts: known formats, and strings too random to be words.

Known formats are assignments to credential names, access keys and long hexadecimal runs. Beyond them, long
unbroken strings that mix digits and letters are candidates. A window slides over each candidate while the counts of
its characters are kept up to date, and the candidate is reported if the Shannon entropy of some window reaches the
threshold of the candidate's character class, unless the allow-list explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus
from panelcast.llm.spans import match_spans, once, replace_matches

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
# The name and sign that come before an assigned value, which may itself contain signs and names.
ASSIGNED_NAME = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGNED_LENGTH = 8
# Equal to the runs without a lower bound that reach 16 and 32 characters.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"

# Stands for each character of an assignment that was found; texts hold no such character.
MASK = "\uffff"

WINDOW = 20
CANDIDATE = (r"(?<![A-Za-z0-9+/_=\uffff-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}+(?!\uffff)" % WINDOW)
# (character class, least entropy in bits of a window) in the order in which a candidate is classified.
CLASS_ENTROPY = ((r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.9), (r"^[A-Za-z0-9]+$", 3.6), (r".", 3.8))
# Strings that look random but are public: UUIDs, digests named as such, dated paths, data-format markers.
ALLOWED = (r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
           r"^(?i:md5|sha1|sha256|sha512|integrity)[-_=]", r"/[12][0-9]{3}/[01]?[0-9]/", r"^[A-Za-z]++(?:[-_/][A-Za-z]++)*+[0-9]{0,4}$")


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row of an ASCII string.

    The sum of n log2 n over the counts n changes only by the character that enters and the one
    that leaves, so each step costs the same however long the window is.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(codes: Column) -> Column:
        return F.transform(codes, lambda code, place: F.struct(
            code.alias("entering"), F.coalesce(F.get(codes, place - window), F.lit(-1)).alias("leaving"),
            (place + 1 >= window).alias("whole")))

    def counted(state: Column, now: Column) -> Column:
        entering, leaving = now["entering"], now["leaving"]
        had, left = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        total = F.when(entering == leaving, state["sum"]).otherwise(
            state["sum"] + weight(had + 1) - weight(had)
            + F.when(leaving >= 0, weight(left - 1) - weight(left)).otherwise(F.lit(0.0)))
        counts = F.transform(state["counts"], lambda n, code: n + (code == entering).cast("int")
                             - (code == leaving).cast("int"))
        entropy = F.when(now["whole"], F.log2(F.lit(float(window))) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.greatest(state["highest"], entropy).alias("highest"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("highest"))
    codes = F.transform(F.slice(F.split(text, ""), F.lit(1), F.length(text)), F.ascii)
    return F.aggregate(once(codes, step), start, counted, lambda state: state["highest"])


def is_random(text: Column) -> Column:
    """Whether a candidate reaches its class's entropy and no allow-list pattern explains it."""
    least = F.lit(CLASS_ENTROPY[-1][1])
    for pattern, bits in reversed(CLASS_ENTROPY[:-1]):
        least = F.when(text.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(allowed, False).otherwise(highest_entropy(text) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, known, random) for each row of ``docs`` (``doc_id``, ``text``): arrays of (start, end, kind, text).

    ``known`` holds spans of kind assign, access and hex, each kind's matches leftmost and not overlapping;
    ``random`` those of kind entropy that touch no known span. Places count code points. A null or empty text has none.
    """
    text = F.coalesce("text", F.lit(""))

    def assigns(match: Column) -> Column:
        return F.length(F.regexp_replace(match, ASSIGNED_NAME, "")) >= ASSIGNED_LENGTH

    assigned = F.filter(match_spans(text, ASSIGNMENT, "assign"), lambda span: assigns(span["text"]))
    known = F.concat(assigned, match_spans(text, ACCESS_KEY, "access"), match_spans(text, HEXADECIMAL, "hex"))
    rest = replace_matches(text, ASSIGNMENT, lambda match: F.when(assigns(match), F.repeat(F.lit(MASK), F.char_length(match)))
                           .otherwise(match))
    found = docs.select("doc_id", known.alias("known"), match_spans(rest, CANDIDATE, "entropy").alias("candidates"))
    # Access keys and hexadecimal runs lie within one candidate.
    fresh = F.filter("candidates", lambda span: ~span["text"].rlike(f"{ACCESS_KEY}|{HEXADECIMAL}") & is_random(span["text"]))
    return found.select("doc_id", "known", F.when(F.size("candidates") > 0, fresh).otherwise(F.col("candidates"))
                        .alias("random"))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind (assign, access, hex, entropy), joined by commas."""
    order = F.array(*map(F.lit, ("assign", "access", "hex", "entropy")))
    ranked = F.array_sort(F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.array_position(order, span["kind"]).alias("rank"), span["end"].alias("end"),
        span["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's secrets: counts of the known kinds, a digest of their spans, and all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"),
                        spans_text(F.concat("known", "random")).alias("spans"))
