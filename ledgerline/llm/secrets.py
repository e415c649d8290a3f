"""Find credentials in text: known forms by pattern, unknown ones by how random they look."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.work import stored, table

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{24,}"
KINDS = ["assign", "access", "hex", "random"]

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower36": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper36": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS = 7
BLOCK = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _before(lengths: Column) -> Column:
    """For each element of an array, the sum of those before it.

    Whole blocks are summed first, so that an element adds up only its own block.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("bigint"), lambda s, x: s + x)

    def summed(lengths: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lengths) + 1, F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: total(F.slice(lengths, at, BLOCK)))
        earlier = _with(blocks, lambda b: F.transform(b, lambda _, i: total(F.slice(b, F.lit(1), i))))
        return _with(
            earlier,
            lambda e: F.transform(
                lengths,
                lambda _, i: F.get(e, F.floor(i / BLOCK).cast("int")) + total(F.slice(lengths, i - i % BLOCK + 1, i % BLOCK)),
            ),
        )

    return _with(lengths, summed)


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, hit), in code points.

    The text between matches and the matches themselves alternate, so their running
    lengths give the positions.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(hit), F.lit(0)).alias("long"), hit.alias("hit")),
    )

    def span(piece: Column, before: Column) -> Column:
        start = before + piece["gap"]
        return F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (start + piece["long"]).alias("end"),
            piece["hit"].alias("hit"),
        )

    placed = lambda p: F.zip_with(p, _before(F.transform(p, lambda x: x["gap"] + x["long"])), span)
    return F.filter(_with(pieces, placed), lambda s: s["hit"].isNotNull())


def _encoding(token: Column) -> Column:
    """The narrowest alphabet that holds a token; null unless it mixes digits with letters."""
    return (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$") & token.rlike("[0-9]") & token.rlike("[A-Fa-f]"), "hex")
        .when(token.rlike("^[A-Z2-7]+$") & token.rlike("[2-7]") & token.rlike("[A-Z]"), "base32")
        .when(token.rlike("^[a-z0-9]+$") & token.rlike("[0-9]") & token.rlike("[a-z]"), "lower36")
        .when(token.rlike("^[A-Z0-9]+$") & token.rlike("[0-9]") & token.rlike("[A-Z]"), "upper36")
        .when(token.rlike("[0-9]") & token.rlike("[A-Za-z]"), "base64")
    )


def _randomness(token: Column, alphabet: str) -> Column:
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return _with(codes, lambda codes: _p_value(codes, len(alphabet)))


def _p_value(codes: Column, size: int) -> Column:
    """P-value of a token's codes under "drawn evenly from an alphabet of this size".

    Three tests that are independent under that assumption add up to one chi-squared
    statistic: evenness over seven bins of the alphabet (6 degrees of freedom), runs above
    and below its middle (1), and serial correlation at a distance of two (1).
    """
    n = F.size(codes)

    def evenness(bins: Column) -> Column:
        total = F.lit(0.0)
        for b in range(BINS):
            share = len([c for c in range(size) if c * BINS // size == b]) / size
            gap = F.size(bins) - F.size(F.array_remove(bins, b)) - F.size(bins) * share
            total = total + gap * gap / (F.size(bins) * share)
        return total

    even = _with(F.transform(codes, lambda c: F.floor(c * BINS / size)), evenness)
    changes = F.size(
        F.filter(
            F.zip_with(codes, F.slice(codes, 2, n), lambda a, b: (a * 2 >= size) != (b * 2 >= size)), lambda x: x
        )
    )
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle, variance = (size - 1) / 2, (size * size - 1) / 12
    products = F.zip_with(codes, F.slice(codes, 3, n), lambda a, b: (a - middle) * (b - middle))
    total = F.aggregate(products, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    serial = total / (variance * F.sqrt(n - 2))
    return _with(
        (even + F.pow(runs, F.lit(2)) + F.pow(serial, F.lit(2))) / 2,
        lambda half: F.exp(-half) * (1 + half + half * half / 2 + half * half * half / 6),
    )


def _tested(token: Column) -> Column:
    """Struct (band, p) of a token: its encoding with its length band, and its p-value.

    The p-value is null for a token without an encoding.
    """
    band = F.least(F.floor(F.log2(F.length(token) / 24.0)), F.lit(4)).cast("string")

    def result(encoding: Column) -> Column:
        p = None
        for name, alphabet in ALPHABETS.items():
            plain = F.lower(token) if name == "hex" else F.translate(token, "-_", "+/")
            p = (F if p is None else p).when(encoding == name, _randomness(plain, alphabet))
        return F.struct(F.concat_ws("/", encoding, band).alias("band"), p.alias("p"))

    return _with(_encoding(token), result)


def _cutoffs(tested: DataFrame, rate: float) -> dict[str, float]:
    """Per band, the largest p-value that the Benjamini-Hochberg procedure rejects.

    P-values are rounded up to a hundredth of a power of ten first, so the procedure runs on
    a small table of counts. There is one result for each encoding and length band, 25 at most.
    """
    steps = F.least(F.floor(-F.log10(F.greatest("p", F.lit(1e-30))) * 100), F.lit(3000))
    counts = tested.groupBy("band", steps.alias("step")).count()
    ranked = counts.selectExpr(
        "band",
        "pow(10, -step / 100) AS p",
        "sum(count) OVER (PARTITION BY band ORDER BY step DESC) AS rank",
        "sum(count) OVER (PARTITION BY band) AS total",
    )
    rejected = ranked.where(F.col("p") <= rate * F.col("rank") / F.col("total"))
    return {r["band"]: r["p"] for r in rejected.groupBy("band").agg(F.max("p").alias("p")).collect()}


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
        ),
        ",",
    )


def find_secrets(spark: SparkSession, docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Secrets in every text, as counts and as ``kind:start:end`` spans.

    Three kinds follow known forms: ``assign`` (a password or token given a value), ``access``
    (cloud access keys) and ``hex`` (long hexadecimal strings). The kind ``random`` adds tokens
    of 24 or more characters, digits and letters mixed, whose characters pass for random: a
    token is cleared only where the tests reject randomness under false-discovery control among
    tokens of its encoding and length, so at most ``rate`` of the cleared ones should be real
    keys. A random token may also lie inside a span of another kind.

    A null or empty text has no spans. Repeated rows each give their own result row, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= 12
    bare = lambda spans: F.transform(spans, lambda s: s.dropFields("hit"))
    tokens = F.transform(
        _spans(text, TOKEN, "random"),
        lambda s: F.struct(s.dropFields("hit").alias("span"), _tested(s["hit"]).alias("test")),
    )
    found = stored(
        spark,
        docs.select(
            "doc_id",
            bare(F.filter(_spans(text, ASSIGN, "assign"), value)).alias("assign"),
            bare(_spans(text, ACCESS, "access")).alias("access"),
            bare(_spans(text, HEX, "hex")).alias("hex"),
            F.filter(tokens, lambda t: t["test"]["p"].isNotNull()).alias("tokens"),
        ),
        "secrets",
    )
    cutoffs = _cutoffs(found.select(F.explode("tokens.test").alias("t")).select("t.*"), rate)
    limit = lambda band: F.coalesce(*(F.when(band == b, F.lit(p)) for b, p in cutoffs.items()), F.lit(0.0))
    random = F.transform(
        F.filter("tokens", lambda t: t["test"]["p"] > limit(t["test"]["band"])), lambda t: t["span"]
    )
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.concat(base, random)).alias("spans"),
        F.size(random).cast("bigint").alias("n_random"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return find_secrets(spark, table(spark, folder, "documents"))
