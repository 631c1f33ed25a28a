"""Personal data by rules and a skip-chain conditional random field.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual forms. Other tokens that look like one of them, say a card number run
together with the next one or a phone number without its country code, are nodes
of a random field with the rule findings. A node depends on its own form, on its
neighbours in the text (chain) and on similar tokens anywhere in the document
(skip edges), so that a number recognised once is recognised wherever it is
repeated. Labels follow from loopy message passing over all documents of a batch
at once; findings of the rules are fixed. Each token is tied to the previous
similar one, so a number repeated n times has n - 1 skip edges.

The field is trained on the rules' own findings in a bounded draw of documents.
To make it learn from neighbours, every node is also shown with its form hidden.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Tokens that may be personal data in an unusual form.
LOOKALIKE = re.compile(
    r"(?<![\w.+-])(?:"
    r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
    r"|(?:[+]?[0-9]{1,3} )?\([0-9]{2,4}\) ?[0-9][0-9.-]{4,20}[0-9]"
    r"|[0-9][0-9./-]{5,28}[0-9]"
    r")(?!\w)"
)
ROUNDS = 10


@dataclass(frozen=True)
class Field:
    """weights: label by form. chain, skip: how much neighbours and similar tokens agree."""

    weights: np.ndarray
    chain: float
    skip: float


@dataclass(frozen=True)
class Node:
    label: int  # 0 for none of KINDS, else its place from 1
    start: int
    end: int
    fixed: bool


def luhn(digits: str) -> bool:
    """Whether a digit string carries a valid check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    least, at = 0, text.find("@")
    while at >= 0:
        start = least + len(text[least:at].rstrip(LOCAL))
        least = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            least = domain.end()
            yield start, least
        at = text.find("@", least)


def rule_findings(text: str) -> list[Node]:
    """Personal data in its usual forms, by kind and start; a match that fails its check is dropped."""
    found = [Node(1, a, b, True) for a, b in _emails(text)]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(Node(2, *m.span(), True))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(Node(3, *m.span(), True))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(DIGIT.findall(m[0])) <= 15:
                found.append(Node(4, *m.span(), True))
    return found


def nodes_of(text: str, found: list[Node]) -> list[Node]:
    """Rule findings and look-alikes outside them, in text order."""
    nodes = sorted(found, key=lambda n: (n.start, n.end))
    covered, i = [], 0
    for m in LOOKALIKE.finditer(text):
        while i < len(nodes) and nodes[i].end <= m.start():
            i += 1
        if (i == len(nodes) or nodes[i].start >= m.end()) and ("at" in m[0] or len(DIGIT.findall(m[0])) >= 7):
            covered.append(Node(0, *m.span(), False))
    return sorted(nodes + covered, key=lambda n: (n.start, n.end))


def form(token: str) -> np.ndarray:
    """What a token looks like."""
    digits = "".join(DIGIT.findall(token))
    count, mail = len(digits), "@" in token or "at)" in token or "at]" in token
    parts = token.split(".")
    return np.array([
        1.0,
        mail,
        not mail and len(parts) == 4 and all(p.isdigit() and len(p) <= 3 for p in parts),
        not mail and 16 <= count <= 19,
        not mail and 16 <= count <= 19 and luhn(digits),
        not mail and 8 <= count <= 15 and len(parts) < 4,
        "+" in token[:1],
        "(" in token and not mail,
        "/" in token,
    ], dtype=float)


def likeness(token: str) -> str:
    """Tokens with the same likeness are tied: the name of an address, the last ten digits of a number."""
    if "@" in token or "at)" in token or "at]" in token:
        return re.split(r" ?[@(\[]", token, maxsplit=1)[0].lower()
    return "".join(DIGIT.findall(token))[-10:]


def _graph(texts: list[str], graphs: list[list[Node]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Forms of all nodes, and edges (a, b) with whether they are skip edges."""
    forms, a, b, skip, size = [], [], [], [], 0
    for text, nodes in zip(texts, graphs):
        last: dict[str, int] = {}
        for i, node in enumerate(nodes, size):
            token = text[node.start : node.end]
            forms.append(form(token))
            like = last.get(key := likeness(token))
            for other, tied in ((i - 1 if i > size else None, False), (like, True)):
                if other is not None:
                    a.append(other)
                    b.append(i)
                    skip.append(tied)
            last[key] = i
        size += len(nodes)
    return np.array(forms), np.array(a, dtype=np.int64), np.array(b, dtype=np.int64), np.array(skip, dtype=bool)


def beliefs(own: np.ndarray, a: np.ndarray, b: np.ndarray, agree: np.ndarray) -> np.ndarray:
    """Label probabilities of every node by loopy message passing.

    ``own`` holds the nodes' log potentials; an edge favours equal labels by ``agree``.
    """
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    gain = np.expm1(np.concatenate([agree, agree]))[:, None]
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = total[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        sent = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        messages = 0.5 * messages + 0.5 * (sent - sent.max(axis=1, keepdims=True))
    total = own.copy()
    np.add.at(total, target, messages)
    share = np.exp(total - total.max(axis=1, keepdims=True))
    return share / share.sum(axis=1, keepdims=True)


def find_spans(texts: list[str], field: Field | None) -> list[list[tuple[int, int, int, bool]]]:
    """Per text its spans (kind from 1, start, end, found by a rule), by kind and start."""
    found = [rule_findings(t) for t in texts]
    spans = [[(n.label, n.start, n.end, True) for n in f] for f in found]
    if field is not None:
        graphs = [nodes_of(t, f) if f or DIGIT.search(t) or "at" in t else [] for t, f in zip(texts, found)]
        graphs = [g if any(not n.fixed for n in g) else [] for g in graphs]
        nodes = [(i, n) for i, g in enumerate(graphs) for n in g]
        if nodes:
            forms, a, b, skip = _graph(texts, graphs)
            own = forms @ field.weights
            for row, (_, n) in zip(own, nodes):
                if n.fixed:
                    row[:] = -60.0
                    row[n.label] = 0.0
            likely = beliefs(own, a, b, np.where(skip, field.skip, field.chain)).argmax(axis=1)
            for (i, n), label in zip(nodes, likely.tolist()):
                if label and not n.fixed:
                    spans[i].append((label, n.start, n.end, False))
    return [sorted(s) for s in spans]


def train_field(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", documents: int = 20000, steps: int = 1500) -> Field | None:
    """Learn from at most ``documents`` documents, drawn by a hash of their id; None if they hold no token to learn from.

    A token counts by its form, its label and its neighbours' labels. These take
    few different values, so tasks return how often each combination occurs.
    """
    kinds = len(KINDS) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                nodes = nodes_of(text, rule_findings(text))
                if nodes:
                    forms, a, b, skip = _graph([text], [nodes])
                    truth = np.eye(kinds)[[n.label for n in nodes]]
                    near = [np.zeros_like(truth), np.zeros_like(truth)]
                    for tied, votes in enumerate(near):
                        np.add.at(votes, a[skip == tied], truth[b[skip == tied]])
                        np.add.at(votes, b[skip == tied], truth[a[skip == tied]])
                    found.update(map(tuple, np.hstack([truth, *near, forms]).astype(int).tolist()))
            yield pd.DataFrame({"token": list(map(list, found)), "uses": list(found.values())})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    drawn = docs.select(F.col(id_column).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(documents)
    # The broadcast side holds at most ``documents`` ids.
    learned = rows.join(F.broadcast(drawn), "id").mapInPandas(run, "token array<int>, uses long")
    learned = learned.groupBy("token").agg(F.sum("uses").alias("uses")).toPandas()
    if not len(learned):
        return None
    tokens = np.array(learned["token"].to_list(), dtype=float)
    order = np.lexsort(tokens.T)
    truth, chain, tied, forms = np.split(tokens[order], [kinds, 2 * kinds, 3 * kinds], axis=1)
    uses = np.tile(learned["uses"].to_numpy(dtype=float)[order], 2)[:, None]
    # Pseudo-likelihood: each node given its neighbours, once as it is and once without its form.
    hidden = forms.copy()
    hidden[:, 1:] = 0.0
    inputs, truth = np.concatenate([forms, hidden]), np.concatenate([truth, truth])
    chain, tied = np.concatenate([chain, chain]), np.concatenate([tied, tied])
    weights, pull = np.zeros((forms.shape[1], truth.shape[1])), np.zeros(2)
    for step in range(steps):
        score = inputs @ weights + pull[0] * chain + pull[1] * tied
        share = np.exp(score - score.max(axis=1, keepdims=True))
        error = uses * (truth - share / share.sum(axis=1, keepdims=True))
        rate = 2.0 / uses.sum()
        weights += rate * (inputs.T @ error - 0.01 * weights)
        pull += rate * (np.array([(error * chain).sum(), (error * tied).sum()]) - 0.01 * pull)
        pull = np.maximum(pull, 0.0)
    return Field(weights, float(pull[0]), float(pull[1]))


def _in_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    rows = max(1, len(batch) * (8 << 20) // max(1, batch.column(column).nbytes))
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def find_personal_data(docs: DataFrame, field: Field | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) per document: kind, start and end (code points, end exclusive) and whether a rule found it.

    Spans are ordered by kind as in ``KINDS``, then by start. A null or empty text
    has none. Without a field only the rules are used. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch, "text"):
                found = find_spans([t.as_py() or "" for t in part.column("text")], field)
                rows = [[{"kind": KINDS[k - 1], "start": s, "end": e, "base": rule} for k, s, e, rule in spans] for spans in found]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, ARROW_SPANS)], names=["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}").withColumnRenamed("id", id_column)


def mask(text: str, spans: Iterable[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind, as in [EMAIL]; of overlapping spans the first counts."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind - 1].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, field: Field | None, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data masked in the text; all other columns and null texts stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_parts(batch, text_column):
                texts = part.column(text_column).to_pylist()
                found = find_spans([t or "" for t in texts], field)
                masked = pa.array([t and mask(t, s) for t, s in zip(texts, found)], part.schema.field(text_column).type)
                yield part.set_column(part.schema.get_field_index(text_column), part.schema.field(text_column), masked)

    return docs.mapInArrow(run, docs.schema)
