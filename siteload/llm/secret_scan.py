"""Find secrets in text: fixed patterns, and random-looking strings told from identifiers by two Markov models.

Both models hold the probability of each character after the one before it, one learned from random strings and
one from ordinary identifiers. A token is reported if its log-likelihood ratio says that it was drawn at random.
Everything runs as Spark expressions; the trained ratio table has a fixed size and travels as a literal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .labelled import STEPS

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIDE = len(ALPHABET) + 1  # place 0: the start of a token

#: Kind, pattern, the group that holds the secret, its least length. In the order in which ties are listed.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
SPAN = "array<struct<start:bigint,kind_order:int,kind:string,end:bigint>>"
BLOCK = 512
LEAST_DIFFERENT = 6  #: characters; separator lines have fewer
#: Words that names in programs and addresses are often made of.
NAME_WORDS = (
    "account action address array author base batch body buffer build button cache change check child class client code "
    "color column comment config content control count current data date default detail device document download edit "
    "element email error event example field file filter first folder format function global group handler header height "
    "history home image import index input instance item join key language last layout length level library limit line "
    "list local login manager map member memory message method model module month name network node number object option "
    "order output page parent password path payment picture plugin position post price private product profile project "
    "public query range rate record region remote report request resource response result role schema screen script"
).split()


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, however often and deeply it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(items: Column, start: Column, step) -> Column:
    """``start`` and what ``step`` makes of it with each item in turn, one value before each item and one behind the last.

    ``step`` is associative, such as a sum. Blocks keep this near linear: adding to an array copies it.
    """
    grow = lambda done, x: F.array_append(done, step(F.element_at(done, -1), x))

    def in_blocks(items: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        totals = F.transform(first, lambda i: F.aggregate(F.slice(items, i, BLOCK), start, step))
        block = lambda before, i, k: F.slice(F.aggregate(F.slice(items, i, BLOCK), F.array(F.get(before, k)), grow), 2, BLOCK)
        return _let(
            F.aggregate(totals, F.array(start), grow),
            lambda before: F.concat(F.array(start), F.flatten(F.transform(first, lambda i, k: block(before, i, k)))),
        )

    return _let(items, in_blocks)


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, keep) -> Column:
    """Spans of the leftmost non-overlapping matches for whose ``group`` the condition ``keep`` holds."""
    regex = F.lit(pattern)
    # The text between matches, then each match: their running lengths are the matches' starts and ends.
    found = F.struct(
        F.regexp_extract_all(text, regex, F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, regex, F.lit(group)).alias("secrets"),
    )

    def spans(f: Column) -> Column:
        lengths = F.transform(f["hits"], lambda hit, i: (F.length(F.get(f["between"], i)) + F.length(hit)).cast("long"))
        span = lambda hit, end: F.struct(
            (end - F.length(hit)).alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end")
        )
        choose = lambda ends: F.transform(
            f["hits"], lambda hit, i: F.when(keep(F.get(f["secrets"], i)), span(hit, F.get(ends, i + 1)))
        )
        ends = _running(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.filter(_let(ends, choose), lambda s: s.isNotNull())

    return F.when(text.rlike(pattern), _let(found, spans).cast(SPAN)).otherwise(F.array().cast(SPAN))


def train(samples: DataFrame, text: str = "text", is_random: str = "is_random") -> np.ndarray:
    """Log-likelihood ratios of random against ordinary for each pair of neighbouring characters.

    ``samples`` holds strings and a boolean label; rows with a null in either are left out, characters outside
    the alphabet are skipped, repeated rows count each time. All pairs are counted in Spark; the driver gets at
    most one count for each label and pair. Without samples every ratio is 0.
    """
    known = F.regexp_replace(F.col(f"`{text}`"), "[^A-Za-z0-9+/_=-]", "")
    rows = samples.select(F.col(f"`{is_random}`").alias("label"), known.alias("t")).where("label is not null and t != ''")
    at = F.explode(F.sequence(F.lit(1), F.length("t")))
    place = lambda i: F.when(i < 1, 0).otherwise(F.instr(F.lit(ALPHABET), F.substring(F.col("t"), i, F.lit(1))))
    pairs = rows.select("label", "t", at.alias("i")).select("label", (place(F.col("i") - 1) * SIDE + place(F.col("i"))).alias("pair"))
    counts = np.ones((2, SIDE * SIDE))
    for row in pairs.groupBy("label", "pair").count().collect():
        counts[int(row.label), row.pair] += row["count"]
    counts = counts.reshape(2, SIDE, SIDE)
    ordinary, random = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (random - ordinary).ravel()


def likelihood_ratio(token: Column, ratios: np.ndarray) -> Column:
    """Mean log-likelihood ratio a character of a token over the alphabet: above 0, rather random."""
    table = F.lit(ratios)
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    step = lambda state, code: F.struct(
        (state["sum"] + F.get(table, state["last"] * SIDE + code)).alias("sum"), code.alias("last")
    )
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))
    return F.aggregate(codes, start, step, lambda state: state["sum"]) / F.length(token)


def _name_forms(words: list[Column], number: Column) -> Column:
    """The ways in which words become a name: snake_case, CamelCase, a path, one with a date, and others."""
    small = [F.lower(w) for w in words]
    date = F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.pmod(number, F.lit(15_000)).cast("int")), "yyyy/MM/dd")
    return F.array(
        F.concat_ws("_", *small), F.upper(F.concat_ws("_", *small)), F.concat(*(F.initcap(w) for w in words)),
        F.concat(small[0], *(F.initcap(w) for w in words[1:])), F.concat_ws("-", *small, F.pmod(number, F.lit(1000))),
        F.concat_ws("/", *small), F.concat_ws("/", date, F.concat_ws("-", *small)),
        F.substring(F.regexp_replace(F.sha2(number.cast("string"), 256), "[a-f]", ""), 1, 30),
    )


def labelled_samples(documents: DataFrame, text: str = "text", rows: int = 10_000, texts: int = 100) -> DataFrame:
    """Samples to train on: encoded digests as random strings, and names, paths and numbers as ordinary ones.

    ``rows`` names are made of `NAME_WORDS`, and further ones of the words of about ``texts`` different texts, or all if
    there are fewer, chosen by a hash before any text is moved. As many digests are made as names. A word is a run of
    ASCII letters.
    """
    digest, short = F.unhex(F.sha2(F.col("id").cast("string"), 256)), F.unhex(F.sha1(F.col("id").cast("string")))
    coded = F.array(
        F.base64(digest), F.regexp_replace(F.base64(digest), "[+/=]", ""), F.lower(F.hex(short)), F.upper(F.hex(short))
    )
    numbers = documents.sparkSession.range(rows)
    random = numbers.select(F.explode(coded).alias("text"), F.lit(True).alias("is_random"))
    word = lambda k: F.element_at(F.lit(NAME_WORDS), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(NAME_WORDS))) + 1).cast("int"))
    names = numbers.select(F.explode(_name_forms([word(k) for k in range(4)], F.xxhash64("id"))).alias("text"), F.lit(False).alias("is_random"))
    share = min(1.0, texts / max(1, documents.count()))
    chosen = F.pmod(F.xxhash64("t"), F.lit(STEPS)) < F.lit(int(share * STEPS))
    some = documents.select(F.col(f"`{text}`").alias("t")).where(F.col("t").isNotNull() & chosen).distinct()
    pair = F.lit("([A-Za-z]{2,})[^A-Za-z]+([A-Za-z]{2,})")
    words = F.arrays_zip(F.regexp_extract_all("t", pair, F.lit(1)).alias("one"), F.regexp_extract_all("t", pair, F.lit(2)).alias("two"))
    forms = _name_forms([F.col("one"), F.col("two")], F.xxhash64("one", "two"))
    ordinary = some.select(F.inline(words)).select(F.explode(forms).alias("text"), F.lit(False).alias("is_random"))
    return random.unionByName(names).unionByName(ordinary)


def find_secrets(documents: DataFrame, ratios: np.ndarray, text: str = "text", threshold: float = 1.25) -> DataFrame:
    """Add ``secrets``: an array of (start, kind_order, kind, end), in code points, end exclusive, by start and kind.

    ``random`` marks tokens of 20 or more characters, `LEAST_DIFFERENT` of them different, whose mean log-likelihood
    ratio exceeds ``threshold``; a secret that a pattern finds too is listed under both kinds. A null or empty text has an empty array, repeated
    rows get equal ones, an empty table gives an empty one; a column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = [
        _spans(whole, order, kind, pattern, group, lambda secret, n=least: F.length(secret) >= n)
        for order, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    varied = lambda token: F.size(F.array_distinct(F.split(token, ""))) >= LEAST_DIFFERENT
    drawn = lambda token: varied(token) & (likelihood_ratio(token, ratios) > threshold)
    found.append(_spans(whole, len(PATTERNS), "random", CANDIDATE, 0, drawn))
    return documents.withColumn("secrets", F.array_sort(F.concat(*found)))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of ``secrets`` in the text by ``[SECRET]``; overlapping spans become one."""
    secrets, whole = F.col("secrets"), F.col(f"`{text}`")
    # Four bytes for each code point: a part is then copied from its place, without reading what lies before it.
    wide = lambda part: F.encode(part, "UTF-32")

    def part(data: Column, start: Column, end: Column) -> Column:
        # The letter in front keeps a byte-order mark at the start from being dropped.
        cut = F.substring(data, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
        return F.substr(F.decode(F.concat(wide(F.lit("x")), cut), "UTF-32"), F.lit(2))

    def replaced(both: Column) -> Column:
        data, done = both["data"], both["done"]
        before = F.transform(secrets, lambda s, i: F.when(s["start"] >= F.get(done, i), F.concat(part(data, F.get(done, i), s["start"]), F.lit("[SECRET]"))))
        rest = part(data, F.element_at(done, -1), F.octet_length(data) / 4)
        return F.concat(F.array_join(before, ""), rest)

    ends = _running(F.transform(secrets, lambda s: s["end"]), F.lit(0).cast("long"), lambda a, x: F.greatest(a, x))
    both = F.struct(wide(whole).alias("data"), ends.alias("done"))
    return documents.withColumn(text, F.when(F.size(secrets) == 0, whole).otherwise(_let(both, replaced)))


def span_text(secrets: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
