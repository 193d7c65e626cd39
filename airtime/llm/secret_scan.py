"""Secret scanning through a trigram index.

Every rule is a regular expression. The strings it cannot match without are turned into a Boolean query over
trigrams. An inverted index, trigram to documents, answers the queries, and only the documents found are matched
against the expressions. A rule without mandatory trigrams is matched against every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import stored

_MOST_STRINGS = 64
#: Bits of one bitmap of Spark's bitmap functions, and how many bitmaps are sent to the tasks at most.
_BITMAP_BITS, _MOST_BITMAPS = 32768, 4096


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret of the given kind if its group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: A private key from its BEGIN line through its END line, however its lines are broken or quoted. Where END is missing:
#: its headers, all long runs of base64, a last short line and a checksum. Possessive repeats keep long keys off the matcher's stack.
_KEY_BREAK = r"""[ \t"']*(?:[\r\n]|\\[rn])(?:[\s"'>|#*]|\\[rn])*+"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
               r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
               rf"|(?:{_KEY_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID): [^\r\n\\]*+)*+"
               r"""(?:(?:[\s"'+,>|#*]|\\[rn])*+[A-Za-z0-9+/=]{40,}+)*+"""
               rf"""(?:{_KEY_BREAK}[A-Za-z0-9+/]++=*+(?![ \t]*[^\s"'\\]))?(?:{_KEY_BREAK}=[A-Za-z0-9+/]{{4}})?)""")
#: Private keys, code-hosting and chat tokens, and signed web tokens.
MORE_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(op, value) -> set[str] | None:
    """Every string that a part of an expression matches, or None if they are many."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if name == "SUBPATTERN":
        return _all_strings(value[-1])
    if name == "BRANCH":
        found = [_all_strings(items) for items in value[1]]
        return None if None in found else set().union(*found)
    if name == "MAX_REPEAT" and value[1] <= 4 and (once := _all_strings(value[2])) is not None:
        times = [{"".join(p) for p in product(once, repeat=n)} for n in range(value[0], value[1] + 1)]
        return set().union(*times)
    return None


def _all_strings(items) -> set[str] | None:
    out = {""}
    for op, value in items:
        own = _strings(op, value)
        if own is None or len(out) * len(own) > _MOST_STRINGS:
            return None
        out = {a + b for a in out for b in own}
    return out


def mandatory_strings(items) -> list[set[str]]:
    """Sets of lower-case strings; of each set, at least one string is in any match."""
    out, run = [], {""}
    for op, value in [*items, (None, None)]:
        own = None if op is None else _strings(op, value)
        if own is not None and len(run) * len(own) <= _MOST_STRINGS:
            run = {a + b for a in run for b in own}
            continue
        if min(map(len, run)) >= 3:
            out.append({s for s in run if not any(t != s and t in s for t in run)})
        run = own or {""}
        if own is None and (str(op) == "SUBPATTERN" or str(op) == "MAX_REPEAT" and value[0] > 0):
            out += mandatory_strings(value[-1])
    return out


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """A list of conditions that all hold in a match; each is met if all trigrams of one alternative occur."""
    return [sorted((frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings), key=sorted)
            for strings in mandatory_strings(regex_parser.parse(pattern))]


def trigram_index(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``trigram``, ``doc_id`` of the given trigrams, A-Z read as a-z."""
    folded = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("folded"))
    present = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams)))
    return folded.select("doc_id", F.explode(present).alias("trigram"))


def candidate_documents(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, doc_id: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """The distinct ``doc_id`` of the documents that answer the trigram query of at least one indexed rule."""
    queries = [query for rule in rules if (query := trigram_query(rule.pattern))]
    trigrams = sorted({t for query in queries for condition in query for option in condition for t in option})
    if not trigrams:
        return docs.select(F.col(doc_id).alias("doc_id")).limit(0)
    postings = stored(trigram_index(docs, trigrams, doc_id, text), "trigrams")
    answered = F.lit(False)
    for query in queries:
        whole = F.lit(True)
        for condition in query:
            whole = whole & F.exists(F.array(*(F.array(*map(F.lit, sorted(option))) for option in condition)),
                                     lambda option: F.size(F.array_except(option, F.col("found"))) == 0)
        answered = answered | whole
    return postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("found")).where(answered).select("doc_id")


def _mark_candidates(docs: DataFrame, candidates: DataFrame, doc_id: str, out: str) -> DataFrame:
    """Add ``out``: true for every candidate and for the few documents that share a candidate's bit.

    Tasks receive bitmaps with 16 bits for each candidate, 16 MB at most, so texts stay where they are read.
    """
    candidates = stored(candidates, "secret-candidates")
    bitmaps = min(_MOST_BITMAPS, candidates.count() * 16 // _BITMAP_BITS + 1)

    def place(key: str) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(key), F.lit(bitmaps * _BITMAP_BITS))
        return F.floor(bit / _BITMAP_BITS).cast("int"), F.pmod(bit, F.lit(_BITMAP_BITS))

    bitmap, bit = place("doc_id")
    bits = candidates.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    bitmap, bit = place(doc_id)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(bits), bitmap == F.col("_bitmap"), "left").withColumn(out, marked).drop("_bitmap", "_bits")


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """All matches of a rule as sorted structs; offsets come from the lengths of what lies between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.length(part["secret"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, doc_id: str = "doc_id", text: str = "text",
                 out: str = "secrets") -> DataFrame:
    """Add ``out``: the secrets of each text as an array of ``start``, ``rank``, ``kind``, ``end``.

    Offsets count characters, the end is exclusive, and spans are sorted by start, then by the order of the rules.
    Matches of one rule do not overlap. Null and empty texts have none. Rows that share an id, or have none, are
    matched each by its own text. Every row returns once; a column already named ``out`` is replaced.
    """
    marked = _mark_candidates(docs, candidate_documents(docs, rules, doc_id, text), doc_id, "_candidate")
    spans = []
    for order, rule in enumerate(rules):
        matches = F.col(text).rlike(rule.pattern)
        if trigram_query(rule.pattern):
            matches = F.col("_candidate") & matches
        spans.append(F.when(matches, _spans(F.col(text), rule, order))
                     .otherwise(F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")))
    return marked.withColumn(out, F.array_sort(F.concat(*spans))).drop("_candidate")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping secrets become one mark."""
    found = find_secrets(docs, text=text, out="_secrets", **options)

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        before = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("_secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(F.col(text))).drop("_secrets")
