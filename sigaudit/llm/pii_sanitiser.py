"""Personal data and the terms that give it away.

Four kinds of identifiers are found by their form.  A term in the same text can
disclose one as well: if "Quillfeather" stands in texts with addresses at one mail domain and
hardly anywhere else, it names the same people.  Most identifiers stand in a single text, so
disclosure is also judged for what they have in common: the mail domain, the network, or the
first digits.  Whatever recurs so is an entity here.

What a term leaves open about an entity is ``-log2 p(entity | term)`` bits, estimated over the
corpus: 0 when the term never occurs without the entity.  Terms that leave less than a threshold
open are removed from every text, also where the entity is missing; a number among them is
generalised.  Only terms that stand with the entity in several different texts are judged, so
a rare word beside an address stays.  Neither rule depends on the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigaudit.llm.bit_filter import bit_filter, passes
from sigaudit.llm.hashed_tokens import MARKS_APART, text_column, text_slices, token_hashes
from sigaudit.llm.storage import discard, stored

KINDS = ("email", "ip", "card", "phone")
#: Bits that a telling term leaves open about an entity at most: it is in 71 % of the term's documents then.
OPEN_BITS = 0.5
#: Different texts in which a term must stand with an entity to be judged.
EVIDENCE = 3
#: Leading digits that phone numbers of one place, or cards of one bank, have in common.
SHARED_DIGITS = 6

EMAIL_NAME, EMAIL_HOST = re.compile(r"[A-Za-z0-9._%+-]*\Z"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is entered at its start only: later starts in it fail like the first.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_NAME = re.compile(r"[^A-Za-z0-9._%+-]")
# Whatever stands between blanks and ASCII marks, as in hashed_tokens.MARKS_APART.
TERM = re.compile(r"[^\x09-\x0D\x20-/:-@\[-`{-~]+")
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
REMOVED, GENERALISED = "[removed]", "[number]"


def luhn_valid(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, each from the farthest start that its name allows."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_NAME.match(text, start - 1):
            start -= 1
        host = EMAIL_HOST.match(text, at + 1)
        if start < at and host:
            yield start, host.end()
            done = host.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all identifiers, by kind and then by place."""
    spans = [("email", *span) for span in find_emails(text)]
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and luhn_valid(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(re.sub(r"[^0-9]", "", match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def entities(kind: str, identifier: str) -> tuple[str, str]:
    """An identifier, and what it has in common with others."""
    if kind == "email":
        common = identifier[identifier.index("@"):].lower()
    elif kind == "ip":
        common = identifier[:identifier.rindex(".")]
    else:
        common = re.sub(r"[^0-9]", "", identifier)[:SHARED_DIGITS]
    return f"{kind}:{identifier.lower()}", f"{kind}s:{common}"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of texts that have any, and the hashes of their terms."""
    for batch in batches:
        keys, found, terms = [], [], []
        for key, text in zip(batch.column("text_key").to_pylist(), text_column(batch).to_pylist()):
            named = sorted({entity for kind, a, b in find_identifiers(text) for entity in entities(kind, text[a:b])})
            if named:
                keys.append(key)
                found.append(named)
                terms.append(np.unique(token_hashes(pa.array([text]), MARKS_APART)[0]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.string())), pa.array(terms, pa.list_(pa.int64()))],
                                         ["text_key", "entities", "terms"])


def _different_terms(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different terms of every text, or those that pass a filter, with the text's key."""
    for batch in batches:
        texts, keys = text_column(batch), batch.column("text_key").to_numpy()
        for start, end in text_slices(texts):
            terms, bounds = token_hashes(texts[start:end], MARKS_APART)
            owner = np.repeat(np.arange(start, end), np.diff(bounds))
            if wanted is not None:
                likely = passes(wanted.value, terms)
                terms, owner = terms[likely], owner[likely]
            order = np.lexsort((owner, terms))
            terms, owner = terms[order], owner[order]
            new = np.ones(len(terms), dtype=bool)
            new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            yield keys[owner[new]], terms[new].view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each stretch a term occurs."""
    for _, terms in _different_terms(batches):
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(terms, return_counts=True))], ["term", "documents"])


def _list_terms(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    for keys, terms in _different_terms(batches, wanted):
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(terms)], ["text_key", "term"])


def _disclosing_terms(keyed: DataFrame, open_bits: float, evidence: int) -> DataFrame:
    """Hashes of the terms that disclose an entity."""
    found = stored(keyed.select("text_key", "text").mapInArrow(_scan, "text_key long, entities array<string>, terms array<long>"), "personal-data")
    holders = found.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    # Entities that stand in the same texts are disclosed by the same terms, so they are judged as one.
    places = holders.select("text_key", F.explode("entities").alias("entity"))
    groups = (places.groupBy("entity").agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("text_key")).alias("group"))
              .filter(F.col("texts") >= evidence).select("entity", "group"))
    members = places.join(groups, "entity").select("text_key", "group").distinct()
    together = (holders.select("text_key", "copies", "terms").join(members, "text_key").select("group", "copies", F.explode("terms").alias("term"))
                .groupBy("group", "term").agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("together"))
                .filter(F.col("texts") >= evidence).groupBy("term").agg(F.max("together").alias("together")))
    judged = stored(together, "judged-terms")
    usage = (keyed.select("text_key", "text").mapInArrow(_count_terms, "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")))
    left_open = -F.log2(F.col("together") / F.col("documents"))
    telling = stored(judged.join(usage, "term").filter(left_open < open_bits).select("term"), "disclosing-terms")
    discard(found)
    discard(judged)
    return telling


def term_spans(text: str, identifiers: list[tuple[str, int, int]], terms: list[int]) -> list[tuple[str, int, int]]:
    """All places of the terms (given by their hashes) outside the identifiers."""
    words = [match.span() for match in TERM.finditer(text)]
    hashes = token_hashes(pa.array([text[a:b] for a, b in words], pa.string()), MARKS_APART)[0].view(np.int64)
    covered = sorted((a, b) for _, a, b in identifiers)
    starts = np.array([a for a, _ in covered], dtype=np.int64)
    reach = np.maximum.accumulate(np.array([0, *(b for _, b in covered)]))
    chosen = [words[i] for i in np.flatnonzero(np.isin(hashes, terms))]
    return [("term", a, b) for a, b in chosen if reach[np.searchsorted(starts, b)] <= a]


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, terms, clean = [], [], []
        for text, disclosing in zip(text_column(batch).to_pylist(), batch.column("disclosing").to_pylist()):
            spans.append(find_identifiers(text))
            terms.append(term_spans(text, spans[-1], disclosing) if disclosing else [])
            clean.append(sanitise(text, spans[-1] + terms[-1]))
        rows = [pa.array([[dict(zip(("kind", "start", "end"), span)) for span in row] for row in column], SPANS) for column in (spans, terms)]
        missing = batch.column("text").is_null().to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows, pa.array(clean, pa.string(), mask=missing)],
                                         ["doc_id", "spans", "terms", "clean_text"])


def find_personal_data(docs: DataFrame, open_bits: float = OPEN_BITS, evidence: int = EVIDENCE) -> DataFrame:
    """One row per document: ``doc_id``, ``spans`` (its identifiers), ``terms`` (disclosing terms) and ``clean_text``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Spans and terms are arrays of (kind, start, end) in
    characters, end exclusive; terms have the kind ``term``.  ``clean_text`` is the text without both.  Null texts count
    as empty and stay null; long texts are read whole; an empty table gives no rows.  Copies of a text count as one
    piece of evidence, so a copied page does not tie its words to its identifiers.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    telling = _disclosing_terms(keyed, open_bits, evidence)
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(telling, "term"))
    listed = keyed.select("text_key", "text").mapInArrow(lambda batches: _list_terms(batches, wanted), "text_key long, term long").distinct()
    disclosing = stored(listed.join(telling, "term").groupBy("text_key").agg(F.collect_list("term").alias("disclosing")), "texts-with-terms")
    span = "array<struct<kind:string,start:long,end:long>>"
    return (keyed.join(disclosing, "text_key", "left").select("doc_id", "text", "disclosing")
            .mapInArrow(_clean, f"doc_id long, spans {span}, terms {span}, clean_text string"))


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` without the spans; numbers that are mere terms are generalised, all else is removed."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if end > done:
            general = kind == "term" and text[start:end].isdigit()
            parts += [text[done:start], GENERALISED if general else REMOVED]
            done = end
    return "".join([*parts, text[done:]])
