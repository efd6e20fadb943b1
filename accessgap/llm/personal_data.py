"""Personal data in texts: fixed patterns, and identifiers that turn up in the same contexts.

Mail addresses, IP addresses, card and phone numbers are found by their form. They are also the seeds of a bootstrap:
the words around them are lexical patterns, and other strings with digits or an @ in such places may be identifiers in
a form that no rule knows. Patterns and instances score each other over several rounds: a pattern is worth the mean
score of its different instances, an instance the best of its patterns. What scores high is added as a span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import read, small_batches
from accessgap.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts amid digits: if it doesn't match from the first of them, it doesn't from a later one.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Strings that may be identifiers, and words of their surroundings.
# Possessive, so that a long string is read once.
CANDIDATE = re.compile(r"(?<!\S)[\"'(<\[]*+([^\s\"'()<>\[\],;]++)(?=[\"')>\].:!?]*+(?:[\s,;]|\Z))")
TELLING = re.compile("[0-9@]")
# Groups with digits, joined by single blanks, hyphens or brackets, are one string; capitals may stand between them.
GROUP = r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]++(?![.,:/@_]?[^\W_]|[@_])"
GROUPS = re.compile(rf"(?<![^\s\"'(<\[])(?:\({GROUP}\)|{GROUP})(?:(?:[ -]|(?<=\))|(?=\())(?:\({GROUP}\)|{GROUP}|[A-Z]{{2,4}}+(?=[ -][A-Z]*+[0-9])))++")
GROUPS_END = re.compile(r"[\"')>\].:!?]*+(?:[\s,;]|\Z)")
# Longer rows of groups may as well be lists, whose members are strings of their own: an account number has up to 34
# characters in groups of four.
LONGEST_ALONE = 42
ROUNDS = 3
LEAST_SEEDS = 5
CONFIDENCE = 0.7


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the identifiers of known form, in the order of start, then of KINDS."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end(), "email"))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def surroundings(text: str, start: int, end: int) -> list[str]:
    """Patterns of a place: the two words before it, and the words on both sides."""
    # The reach doubles until it holds whole words: the first of those before and the last of those after may be cut.
    reach = 60
    while len(before := text[max(0, start - reach):start].split()) < 3 and reach < start:
        reach *= 2
    reach = 40
    while len(after := text[end:end + reach].split()) < 2 and end + reach < len(text):
        reach *= 2
    before, after = [w.lower() for w in before[-2:]], [w.lower() for w in after[:1]]
    found = []
    if len(before) == 2:
        found.append(" ".join(before) + " _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def grouped(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, None]]:
    """Places of strings written in several groups, apart from the `known` spans."""
    starts, found = [s for s, _, _ in known], []
    for m in GROUPS.finditer(text):
        start, end = m.span()
        if end - start >= 5 and not {" ", "("}.isdisjoint(m[0]) and GROUPS_END.match(text, end):
            i = bisect_left(starts, end)
            if all(e <= start for _, e, _ in known[max(0, i - 4):i]):
                found.append((start, end, None))
    return found


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text) to id, the base spans and the instances (seeds and candidates) with their patterns."""
    span = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
    instance = [*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
    for batch in batches:
        spans, instances = [], []
        for item in batch.column("text"):
            text = item.as_py() or ""
            known = base_spans(text)
            places: list = known + grouped(text, known)
            taken = sorted((s for s in places if s[2] or s[1] - s[0] <= LONGEST_ALONE), key=lambda s: s[0])
            covered = 0
            for m in CANDIDATE.finditer(text):
                value = m[1].rstrip(".:!?")
                if not TELLING.search(value):
                    continue
                start, end = m.start(1), m.start(1) + len(value)
                while covered < len(taken) and taken[covered][1] <= start:
                    covered += 1
                if end - start >= 5 and not any(s < end and start < e for s, e, _ in taken[covered:covered + 4]):
                    places.append((start, end, None))
            spans.append([{"start": s, "end": e, "kind": k} for s, e, k in known])
            instances.append([{"start": s, "end": e, "kind": k, "value": text[s:e], "patterns": surroundings(text, s, e)} for s, e, k in places])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(spans, pa.list_(pa.struct(span))), pa.array(instances, pa.list_(pa.struct(instance)))],
            names=["id", "base", "instances"])


def discover(instances: DataFrame) -> DataFrame:
    """(row, start, end, kind) of new identifiers, from rows of (row, start, end, kind, value, patterns).

    A pattern counts for the kind of its seeds and needs LEAST_SEEDS different ones, so that copies of one text prove
    nothing. Scores are sums over different values, added up by Spark before they are joined.
    """
    seen = cut_lineage(instances.select("kind", "value", F.explode("patterns").alias("pattern")).distinct(), "pattern-graph")
    seeds = seen.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    seeds = seeds.groupBy("pattern").agg(F.max_by("kind", "seeds").alias("for_kind"))
    graph = cut_lineage(seen.join(seeds, "pattern"), "pattern-graph")
    score = F.when(F.col("kind") == F.col("for_kind"), 1.0).otherwise(0.0)
    scored = graph.withColumn("score", score)
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("worth"))
        values = graph.join(patterns, "pattern").where("kind is null").groupBy("value", "for_kind").agg(F.max("worth").alias("found"))
        scored = cut_lineage(graph.join(values, ["value", "for_kind"], "left").withColumn(
            "score", F.when(F.col("kind").isNull(), F.coalesce("found", F.lit(0.0))).otherwise(score)).drop("found"), "pattern-scores")
    good = scored.groupBy("pattern", "for_kind").agg(F.avg("score").alias("worth")).where(F.col("worth") >= CONFIDENCE)
    places = instances.where("kind is null").select("row", "start", "end", F.explode("patterns").alias("pattern"))
    return places.join(good, "pattern").groupBy("row", "start", "end").agg(F.max_by("for_kind", "worth").alias("kind"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans): arrays of (start, end, kind) in code points, the end exclusive.

    `base` holds what the fixed patterns find, `spans` also what the bootstrap adds. Null and empty texts have none;
    repeated rows repeat. Spans are in the order of start, then of KINDS.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    span = "start: long, end: long, kind: string"
    scanned = rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, base array<struct<{span}>>, "
                                    f"instances array<struct<{span}, value: string, patterns: array<string>>>")
    scanned = cut_lineage(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    new = discover(scanned.select("row", F.explode("instances").alias("i")).select("row", "i.*"))
    new = new.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("new"))
    order = F.transform(F.concat("base", F.coalesce("new", F.array().cast(f"array<struct<{span}>>"))), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("nth"), s["end"].alias("end"), s["kind"].alias("kind")))
    spans = F.transform(F.array_sort(order), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return scanned.join(new, "row", "left").select(F.col("id").alias(key), "base", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of what has a known form, and all spans."""
    found = personal_data(read(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
