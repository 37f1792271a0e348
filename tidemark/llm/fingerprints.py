"""Document fingerprints: a Merkle tree over sections, paragraphs and passages.

A line is a paragraph; a paragraph is cut into passages of a few words, at the
word whose hash is the smallest among its neighbours, first words of sentences
before others.  So short texts and long lines have several passages too, and an
edit moves only boundaries next to it.  Sections end at blank lines and at
paragraphs whose hash says so.  Passages are hashed; every node above hashes its
children.  Equal roots mean equal texts; where roots differ, only differing
branches need a look to locate the edits.

A fingerprint is text: the root, then the sections separated by ``/``, their
paragraphs by ``.``, with eight hexadecimal digits for each passage.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.words import mix

NEAR = 2  # words on each side that a passage's first word is compared with
LONGEST = 64  # bytes of a passage; repetitive text and text without white space is cut there
# Bytes by kind: 1 for white space, 2 for the end of a sentence, 3 for the first of a wide character,
# which counts as a word, as scripts such as Chinese have no white space.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t\n\v\f\r")], KINDS[list(b".!?")], KINDS[0xE0:] = 1, 2, 3


def digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def starts(data: bytes) -> list[int]:
    """Where passages start within the lines of a text, ascending."""
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    words = np.flatnonzero((kinds[1:] == 3) | (kinds[1:] != 1) & (kinds[:-1] == 1)) + 1
    eights = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    rank = mix(mix(eights[words])) >> np.uint64(1)
    rank[kinds[np.maximum(words - 2, 0)] != 2] |= np.uint64(1 << 63)
    around = np.pad(rank, NEAR, constant_values=np.uint64(2 ** 64 - 1))
    least = np.ones(len(words), bool)
    for i in range(NEAR):
        least &= (rank < around[i:i + len(words)]) & (rank <= around[i + NEAR + 1:i + NEAR + 1 + len(words)])
    return words[least].tolist()


def tree(text: str | None) -> list[list[list[bytes]]]:
    """Hashes of the passages, by section and paragraph."""
    data = (text or "").encode("utf-8", "surrogatepass")
    cuts = [*(starts(data) if data else []), len(data) + 1]
    sections: list[list[list[bytes]]] = [[]]
    at = next_cut = 0
    for line in data.split(b"\n"):
        end, passages = at + len(line), []
        while at < end:
            while cuts[next_cut] <= at:
                next_cut += 1
            stop = min(cuts[next_cut], at + LONGEST, end)
            passages.append(digest(data[at:stop]))
            at = stop
        at = end + 1
        sections[-1].append(passages)
        if not passages or passages[-1][0] < 64:
            sections.append([])
    return sections


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; NULL counts as empty."""
    sections = tree(text)
    node = lambda children: digest(b"%d:" % len(children) + b"".join(children))
    root = node([node([node(p) for p in s]) for s in sections])
    return root.hex() + ":" + "/".join(".".join("".join(h[:4].hex() for h in p) for p in s) for s in sections)


def differing(one: str, other: str) -> list[str]:
    """Passages of ``one`` that ``other`` lacks, as ``section.paragraph.passage`` numbers from 0.

    Equal roots end the comparison; sections and paragraphs that both hold are not opened.
    """
    if one.split(":")[0] == other.split(":")[0]:
        return []
    sections = Counter(other.split(":")[1].split("/"))
    paragraphs = Counter(p for s in sections.elements() for p in s.split("."))
    passages = Counter(p[i:i + 8] for p in paragraphs.elements() for i in range(0, len(p), 8))
    return [f"{i}.{j}.{k // 8}" for i, s in enumerate(one.split(":")[1].split("/")) if s not in sections
            for j, p in enumerate(s.split(".")) if p not in paragraphs
            for k in range(0, len(p), 8) if p[k:k + 8] not in passages]


def likeness(one: str, other: str) -> float:
    """Share of passages in common (0 to 1): twice the common ones over all of both; 1 for equal texts."""
    (root, a), (other_root, b) = one.split(":"), other.split(":")
    if root == other_root:
        return 1.0
    a, b = (x.replace("/", "").replace(".", "") for x in (a, b))
    left, right = (Counter(x[i:i + 8] for i in range(0, len(x), 8)) for x in (a, b))
    common = (left & right).total()
    return 2 * common / max(1, left.total() + right.total())


def fingerprint_of(text: Column) -> Column:
    """Fingerprint column of a text column."""
    return F.pandas_udf(lambda texts: texts.map(fingerprint), "string", F.PandasUDFType.SCALAR)(F.coalesce(text, F.lit("")))


def likeness_of(one: Column, other: Column) -> Column:
    """Likeness column of two fingerprint columns."""
    return F.pandas_udf(lambda a, b: pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float), "double",
                        F.PandasUDFType.SCALAR)(one, other)
