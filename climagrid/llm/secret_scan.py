"""Finding secrets: fixed patterns for known forms, character models for random strings."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.session import ship_package

#: Kinds with a fixed pattern, in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Whole runs of these characters are judged by the character models.
SYMBOLS = string.ascii_letters + string.digits + "+/_-="
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
#: A run is a secret if its characters are e**EVIDENCE times likelier in random strings.
EVIDENCE = 10.0

#: At most this many documents and words of the corpus teach what ordinary strings look like.
SAMPLE_DOCUMENTS, SAMPLE_WORDS = 500, 5000
#: Common parts of names in code and settings, which prose may lack.
NAME_PARTS = ("access add all app array async auth base bool buffer byte cache call check class client close code column "
              "config context count create data date default delete error event false field file filter find first "
              "float format get group handler hash header host http id index info init input int item json key last "
              "length level line list load local log map max message method min name new next node null number object "
              "offset open option order output page parse path plugin port post process proxy query queue read remove "
              "request reset response result row run save schema send server service session set size sort source "
              "start state status stop store stream string sum table task test text thread time token total true type "
              "update url user util value version view web width window worker write xml").split()

SPANS = "array<struct<kind string, start int, end int, score double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("score", pa.float64())]))
INDEX = np.full(128, -1)
INDEX[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


def sample_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Up to ``SAMPLE_WORDS`` distinct plain words from up to ``SAMPLE_DOCUMENTS`` documents, by hash."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chosen = [r.id for r in texts.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).collect()]
    words = texts.where(F.col("id").isin(chosen)).select(
        F.explode(F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9])([A-Za-z]{2,20})(?![A-Za-z0-9])"))).alias("word"))
    return [r.word for r in words.distinct().orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).collect()]


def labelled_strings(words: Iterable[str], count: int = 20_000, seed: int = 7) -> Iterator[tuple[str, bool]]:
    """``count`` ordinary strings (False) and as many random ones (True).

    Ordinary ones are names as code, addresses and file systems have them, made from ``words``
    and ``NAME_PARTS``, besides numbers, dates and rows of one character.  Random ones are keys over the usual alphabets.
    """
    draw = random.Random(seed)
    parts = [*NAME_PARTS, *words]
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_letters + string.digits + "-_", string.ascii_lowercase + string.digits,
                 string.ascii_uppercase + "234567", "0123456789abcdef", "0123456789ABCDEF"]
    for n in range(count):
        chosen = draw.choices(NAME_PARTS if n % 3 == 0 else parts, k=draw.randint(1, 5))
        number = str(draw.randrange(10 ** draw.randint(1, 4)))
        yield draw.choice([
            lambda: "_".join(chosen).lower(), lambda: "_".join(chosen).upper(), lambda: "-".join(chosen).lower(),
            lambda: chosen[0].lower() + "".join(w.capitalize() for w in chosen[1:]),
            lambda: "".join(w.capitalize() for w in chosen), lambda: "/".join(chosen), lambda: "".join(chosen),
            lambda: "/".join(chosen) + "/" + number, lambda: "-".join(chosen) + "-" + number,
            lambda: "".join(draw.choices(string.digits, k=draw.randint(4, 20))),
            lambda: draw.choice("-=_") * draw.randint(4, 40), lambda: draw.choice(SYMBOLS) * draw.randint(4, 40),
            lambda: f"{draw.randint(1900, 2100)}-{draw.randint(1, 12):02}-{draw.randint(1, 31):02}",
        ])(), False
        yield "".join(draw.choices(draw.choice(alphabets), k=draw.randint(16, 64))), True


def train(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """How much each pair of neighbouring characters speaks for a random string.

    Two first-order Markov chains are counted, one over the samples labelled True (random) and one
    over the others; the result is the logarithm of the ratio of their transition probabilities.
    Characters outside ``SYMBOLS`` are left out.
    """
    seen = np.full((2, len(SYMBOLS), len(SYMBOLS)), 0.5)
    for text, is_random in samples:
        code = _codes(text)
        np.add.at(seen[int(is_random)], (code[:-1], code[1:]), 1)
    ordinary, rand = np.log(seen / seen.sum(axis=2, keepdims=True))
    return rand - ordinary


def _codes(text: str) -> np.ndarray:
    code = INDEX[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
    return code[code >= 0]


def evidence(text: str, model: np.ndarray) -> float:
    """The log-likelihood ratio of ``text`` as a random against an ordinary string."""
    code = _codes(text)
    return float(model[code[:-1], code[1:]].sum())


def find_secrets(text: str, model: np.ndarray) -> list[dict]:
    spans = [("assign", *m.span(), 0.0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span(), 0.0) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), 0.0) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: (s[1], BASE_KINDS.index(s[0])))
    known, free = iter(spans), 0
    ahead, more = next(known, None), []
    for m in CANDIDATE.finditer(text):
        while ahead and ahead[1] < m.end():
            free, ahead = max(free, ahead[2]), next(known, None)
        if free <= m.start() and (score := evidence(m[0], model)) >= EVIDENCE:
            more.append(("random", *m.span(), round(score, 3)))
    found = sorted(spans + more, key=lambda s: s[1]) if more else spans
    return [dict(zip(("kind", "start", "end", "score"), s)) for s in found]


def secrets(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) per input row; a span has kind, start, end (code points) and score.

    Assignments to names such as ``password``, access key ids and long hexadecimal strings are
    reported wherever their pattern holds (score 0).  Other runs of at least 16 characters are
    reported as ``random`` if ``model`` (see ``train``) finds enough evidence, which is their
    score, unless they overlap one of the former.  Spans come by start.  A NULL or empty text has
    none; repeated rows are each reported; an empty table gives an empty result; further columns
    may have any name.  Whole texts are read, in time linear in their length.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([find_secrets(t.as_py() or "", model) for t in batch.column(1)], SPAN_TYPE)
            yield pa.record_batch({"doc_id": batch.column(0), "spans": found})

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}")
