"""Find personal data: patterns, and a skip-chain random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  All
number-like tokens of a document are nodes of a conditional random field.
A node's own potentials come from how its digits are grouped and from the
words around it; neighbours in the text are joined in a chain, and tokens that
repeat or resemble one another are linked however far apart.  Loopy belief
propagation lets them agree on labels: ``call 555-010-0100`` is found by its
shape and words, and a number once written as ``+1 (555) 010-0100`` is found
again as ``5550100100``.  The potentials start from general knowledge of
number formats and are estimated from the patterns' own finds in a sample.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from aidstats.llm._text import in_chunks

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"[0-9][0-9().\x20/-]{5,}[0-9]")
# Common groupings of phone numbers first, so that two numbers side by side stay apart; then up to five groups of any size.
_NUMBER = re.compile(r"""(?<![0-9])(?:
    (?:\+?1[\x20.-])?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])
    | [0-9]{2}(?:[\x20.-][0-9]{2}){4}(?![0-9])
    | \(?[0-9]++(?:(?:\)[\x20-]?|[\x20./-]\(?)[0-9]++){0,4})""", re.VERBOSE)
_COUNTRY = re.compile(r"\+[0-9]{1,3}[\x20().-]+")
_GROUP = re.compile("[0-9]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Words beside a number that tell what it is, in the languages of the corpus.
CUES = {
    "phone": "call phone telephone tel ring number nummer numéro número fax mobile cell cellphone whatsapp sms dial anrufen telefon handy mobil rufnummer "
             "téléphone appeler appelez portable teléfono llamar llame móvil",
    "none": "numbers coordinates account policy tracking customer case ticket order invoice isbn issn serial version token reference ref bestellung rechnung commande facture pedido factura",
}
_PHONE_CUES = frozenset(CUES["phone"].split())
#: Groups of digits that mark a North American phone number by themselves.
AMERICAN = ("3-3-4", "1-3-3-4")
#: Potential of a cue, the greatest one learned for a word or a neighbour, and the count added to smooth these.
CUE, MOST, SMOOTH = 3.5, 1.0, 20
#: Documents used to estimate the potentials, at most about so many, and rounds of message passing.
SAMPLE, ROUNDS = 5000, 6
Span = tuple[int, int, str]


class Node(NamedTuple):
    """A number-like token: its place, its label or "" if open, its digits, and how they are grouped."""

    start: int
    end: int
    label: str
    digits: str
    shape: str


class Potentials(NamedTuple):
    """Logarithms for each label: by grouping, by nearby word, for neighbours and for linked tokens."""

    shapes: dict[str, np.ndarray]
    words: dict[str, np.ndarray]
    chain: np.ndarray
    links: np.ndarray


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern finds, by start."""
    spans = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else last
        if domain:
            spans.append((start, last, "email"))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(text: str, start: int, end: int) -> str:
    """Sizes of the groups of digits, as 3-3-4, "word" for digits in a word or an amount, or "card" with valid check digits.

    "low" follows a grouping like that of a North American number whose area code starts with 0 or 1, as none does.
    """
    before, after = text[start - 1:start], text[end:end + 1]
    if before.isalpha() or after.isalpha() or (before and before in "_$€£#") or after == "_":
        return "word"
    digits = _digits(text[start:end])
    if 14 <= len(digits) <= 19 and _luhn(digits):
        return "card"
    groups = _GROUP.findall(text, start, end)
    shape = "-".join(str(len(group)) for group in groups)
    return f"{shape} low" if shape in AMERICAN and groups[-3][0] in "01" else shape


def _shape_counts(shape: str) -> np.ndarray:
    """How often a number of this shape has each label, before any is counted."""
    counts = np.full(len(LABELS), 0.05)
    if shape == "card":
        counts[0], counts[LABELS.index("card")] = 1, 10
        return counts
    sizes = [] if shape == "word" else [int(size) for size in shape.removesuffix(" low").split("-")]
    total = sum(sizes)
    if shape in AMERICAN:
        none, phone = 1, 10
    elif not 7 <= total <= 15 or shape in ("4-2-2", "2-2-4") or shape.endswith("low"):
        none, phone = 50, 0.05
    elif len(sizes) == 1 or set(sizes[1:]) == {3}:
        none, phone = 20, 1
    else:
        # Pairs of digits and the like are as often lists of numbers: a word beside them has to tell.
        none, phone = 4, 1
    counts[0], counts[LABELS.index("phone")] = none, phone
    return counts


def _nodes(text: str) -> tuple[list[Span], list[Node]]:
    """The pattern spans, and the nodes of a document in the order of the text.

    What a pattern matched but its check refused is an open number like any
    other: it may hold a number of another kind, or several.
    """
    spans = pattern_spans(text)
    nodes = [Node(a, b, kind, _digits(text[a:b]), "") for a, b, kind in spans if kind != "email"]
    at, reach = 0, 0
    for run in _RUN.finditer(text):
        place = max(0, run.start() - 2)
        while m := _NUMBER.search(text, place, run.end()):
            start, end = m.span()
            place = end
            while at < len(spans) and spans[at][0] < end:
                reach = max(reach, spans[at][1])
                at += 1
            if reach > start:
                # Go on behind the find, as another number may follow it at once.
                place = max(reach, start + 1)
                continue
            digits = _digits(m[0])
            if 7 <= len(digits) <= 19:
                nodes.append(Node(start, end, "", digits, _shape(text, start, end)))
    return spans, sorted(nodes)


def _words_near(text: str, node: Node) -> set[str]:
    """The three words before a number and the one after it, in lower case."""
    before = _WORD.findall(text[max(0, node.start - 40):node.start])[-3:]
    after = _WORD.findall(text[node.end:node.end + 25])[:1]
    return {word.lower() for word in (*before, *after)}


def _links(nodes: list[Node]) -> list[tuple[int, int]]:
    """Each node linked to the one before it that has the same last digits."""
    latest: dict[str, int] = {}
    links = []
    for i, node in enumerate(nodes):
        ending = node.digits[-7:]
        if ending in latest:
            links.append((latest[ending], i))
        latest[ending] = i
    return links


def _tally(text: str) -> Counter:
    """(table, row, label) of what a document tells about the potentials.

    An open number counts as no personal data if its shape says so and no
    word beside it speaks for a phone; the labels of others aren't known.
    """
    tally, nodes, labels = Counter(), _nodes(text)[1], []
    for node in nodes:
        words, label = _words_near(text, node), node.label
        if not label and _shape_counts(node.shape)[0] >= 20 and not words & _PHONE_CUES:
            label = "none"
        if node.shape == "word":
            label = ""  # decided by its shape; what is around it says nothing about other numbers
        labels.append(label)
        if label:
            tally.update(("word", word, label) for word in ("", *words))
        country = _COUNTRY.match(text, node.start, node.end) if label == "phone" else None
        # A phone number's shape without its country is that of the same number written at home.
        shape = _shape(text, country.end(), node.end) if country else node.shape
        if label and "-" in shape:
            tally["shape", shape, label] += 1
    tally.update(("chain", a, b) for a, b in zip(labels, labels[1:]) if a and b)
    tally.update(("link", labels[a], labels[b]) for a, b in _links(nodes) if labels[a] and labels[b])
    return tally


def fit_potentials(df: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Potentials:
    """The potentials, estimated from the labels that the patterns give in a sample.

    The sample has about ``sample`` documents chosen by a hash of the key; an
    empty table gives those of general knowledge alone.
    """
    total = max(df.count(), 1)
    rows = df.where(F.pmod(F.xxhash64(F.lit("potentials"), key), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / total)))

    def count(frames):
        for frame in frames:
            tally = Counter()
            for value in frame[text].dropna():
                tally.update(_tally(value))
            yield pd.DataFrame([(*place, n) for place, n in tally.items()], columns=["kind", "row", "label", "n"])

    found = rows.select(text).mapInPandas(count, "kind string, row string, label string, n long")
    shapes: dict[str, np.ndarray] = {}
    words: dict[str, np.ndarray] = {}
    general, chain, links = np.zeros(5), np.zeros((5, 5)), np.full((5, 5), 0.5) + 20 * np.eye(5)
    for kind, row, label, n in found.groupBy("kind", "row", "label").agg(F.sum("n")).collect():
        at = LABELS.index(label)
        if kind == "shape":
            shapes.setdefault(row, _shape_counts(row))[at] += n
        elif kind == "word" and row:
            words.setdefault(row, np.zeros(5))[at] += n
        elif kind == "word":
            general[at] += n
        else:
            (chain if kind == "chain" else links)[LABELS.index(row), at] += n
    def lift(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
        """How much more often labels were counted than if they stood anywhere."""
        return np.clip(np.log((counts + SMOOTH) / (usual + SMOOTH)), -MOST, MOST)

    share = general / max(general.sum(), 1)
    near = {word: lift(counts, counts.sum() * share) for word, counts in words.items()}
    for label, cues in CUES.items():
        for word in cues.split():
            near[word] = near.get(word, 0.0) + CUE * (np.array(LABELS) == label)
    return Potentials({shape: np.log(counts / counts.sum()) for shape, counts in shapes.items()}, near,
                      lift(chain, np.outer(chain.sum(axis=1), chain.sum(axis=0)) / max(chain.sum(), 1)),
                      np.log(links / links.sum(axis=1, keepdims=True)))


def _own(text: str, node: Node, potentials: Potentials) -> np.ndarray:
    """A node's potentials without those it shares with others."""
    if node.label:
        return np.where(np.arange(5) == LABELS.index(node.label), 0.0, -20.0)
    own = potentials.shapes.get(node.shape)
    if own is None:
        counts = _shape_counts(node.shape)
        own = np.log(counts / counts.sum())
    return own + sum(potentials.words[word] for word in _words_near(text, node) if word in potentials.words)


def _propagate(own: np.ndarray, chain: list[tuple[int, int]], links: list[tuple[int, int]], potentials: Potentials) -> np.ndarray:
    """The most likely label of each node after rounds of sum-product messages along chain and links."""
    if not chain:
        return own.argmax(axis=1)
    a, b = np.array([*chain, *links]).T
    source, target = np.concatenate((a, b)), np.concatenate((b, a))
    back = np.roll(np.arange(len(source)), len(a))
    linked = np.arange(len(a)) >= len(chain)
    alike = (potentials.links + potentials.links.T) / 2
    pair = np.concatenate([np.where(linked[:, None, None], alike, side) for side in (potentials.chain, potentials.chain.T)])
    messages = np.zeros((len(source), 5))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = (belief[source] - messages[back])[:, :, None] + pair
        messages = np.logaddexp.reduce(out, axis=1)
        messages -= messages.max(axis=1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def all_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and those together with what the random field adds."""
    spans, nodes = _nodes(text)
    if all(n.label for n in nodes):
        return spans, spans
    own = np.stack([_own(text, node, potentials) for node in nodes])
    labels = _propagate(own, [(i, i + 1) for i in range(len(nodes) - 1)], _links(nodes), potentials)
    more = [(n.start, n.end, LABELS[label]) for n, label in zip(nodes, labels) if not n.label and label]
    return spans, sorted([*spans, *more], key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(df: DataFrame, potentials: Potentials, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, spans): places of personal data in every whole text, as kind:start:end in code points.

    ``base`` are the patterns' finds and ``spans`` also those of the random
    field.  Null and empty texts have none.
    """
    schema = StructType([df.schema[key], StructField("base", ArrayType(StringType())), StructField("spans", ArrayType(StringType()))])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [all_spans(value or "", potentials) for value in batch.column(text).to_pylist()]
        columns = [pa.array([[f"{kind}:{a}:{b}" for a, b, kind in pair[i]] for pair in found], pa.list_(pa.string())) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([batch.column(key), *columns], schema.names)

    return df.select(key, text).mapInArrow(in_chunks(transform, text), schema)


def mask_personal_data(df: DataFrame, potentials: Potentials, text: str = "text") -> DataFrame:
    """The same rows with each piece of personal data replaced by its kind in brackets."""
    schema = df.schema

    def masked(value: str | None) -> str | None:
        parts, done = [], 0
        for start, end, kind in all_spans(value, potentials)[1] if value else ():
            if end > done:
                parts += [value[done:max(start, done)], f"[{kind}]"] if start >= done else []
                done = end
        return value if not done else "".join([*parts, value[done:]])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([masked(value) for value in batch.column(text).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([texts if f.name == text else batch.column(f.name) for f in schema], schema.names)

    return df.mapInArrow(in_chunks(transform, text), StructType([StructField(f.name, StringType() if f.name == text else f.dataType) for f in schema]))
