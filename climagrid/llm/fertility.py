"""Text quality rules, and how well public vocabularies fit a text (tokeniser fertility)."""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climagrid.llm.slicing import pieces, rolling_words, word_hashes
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.session import ship_package

SYMBOLS = "#*$%&|<>"
WHITE = "\t\n\x0b\x0c\r "
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Spreads (quartile distance scaled to a normal distribution) from the median of texts of like
#: length in a language or script within which a measure may lie.
BAND = 4.0
#: A length class (a doubling of the word count) of so many texts has a band half way between its own
#: and that of its whole language; larger ones come closer to their own, smaller ones to the whole.
HALF_OWN = 100
#: The least spread assumed of very long texts.  Short ones scatter more: a text of SHORT words
#: has twice as much.
LEAST_SPREAD = {"chars_per_token": 0.005, "byte_share": 0.02, "token_entropy": 0.003}
SHORT = 400
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: How a byte-level vocabulary cuts a text before it merges bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def measures_of(vocabularies: int) -> list[str]:
    """The measures' columns: those of the second vocabulary end with _2, and so on."""
    return [m + (f"_{i + 1}" if i else "") for i in range(vocabularies) for m in LEAST_SPREAD]


def quality_rules(docs: DataFrame, vocabularies: list[str], id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str | None = "lang") -> DataFrame:
    """Judge each text by simple counts and by what public vocabularies make of it.

    ``vocabularies`` are files of sentencepiece (.model) or tiktoken (.tiktoken).  Two of different
    make see different faults: one spells rare characters as bytes, the other merges bytes.

    Counts: words, code points in words, symbols, lines with a word that equal an earlier line,
    and words in 3-word windows that the text has twice or more.  Under ``MIN_WORDS`` words, or
    over half of them repeated, a text fails (base_failed).  Measures, over the tokens of every
    word and for each vocabulary: characters per token, the share of tokens that are bytes instead of
    whole characters, and the entropy of the tokens relative to the largest possible.  A text is rejected if a measure lies outside the band of
    its language, or of its script where the language is NULL or ``lang_col`` is None.  Bands
    come from the quartiles of all documents that do not fail, by length, once the trend with the
    length is taken out: the entropy falls and the scatter shrinks as texts grow.

    Returns one row per input row: doc_id, band (language or script), the counts, the measures,
    base_failed and kept.  A NULL text has no words; its measures are NULL.
    """
    spark = docs.sparkSession
    ship_package(spark)
    contents = []
    for path in vocabularies:
        with open(path, "rb") as file:
            contents.append((os.path.splitext(path)[1], file.read()))
    models = spark.sparkContext.broadcast(contents)
    measures = measures_of(len(vocabularies))
    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in COUNTS),
                        *(f"{m} double" for m in measures)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [vocabulary(*model) for model in models.value]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            langs = [lang or script(t) for lang, t in zip(batch.column(2).to_pylist(), texts)]
            raw = [t.encode() for t in texts]
            columns = [np.concatenate(x) for x in zip(*(
                (*text_counts(texts[a:b], raw[a:b]), *(m for v in loaded for m in v.measures(raw[a:b], words)))
                for a, b in pieces(raw) for words in [different_words(raw[a:b])]))]
            yield pa.record_batch({"doc_id": batch.column(0), "lang": pa.array(langs, pa.string())} | {
                name: pa.array(values, from_pandas=True) for name, values in zip((*COUNTS, *measures), columns)})

    lang = F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")
    rows = materialized(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                                    lang.alias("lang")).mapInArrow(measure, schema)
                        .withColumnRenamed("lang", "band")
                        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                    | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))))
    length = F.log2(F.greatest("n_words", F.lit(1)))
    trends = rows.filter("not base_failed").groupBy(F.col("band").alias("trend_of")).agg(
        *(F.regr_slope(F.col(m), length).alias(f"{m}_trend") for m in measures))
    level = rows.join(bounded_broadcast(trends), F.col("band") == F.col("trend_of"), "left").select(
        *rows.columns, F.floor(length).alias("size"),
        *((F.col(m) - F.coalesce(f"{m}_trend", F.lit(0.0)) * length).alias(f"{m}_level") for m in measures))
    quartiles = materialized(level.filter("not base_failed").rollup(F.col("band").alias("of"), F.col("size").alias("of_size")).agg(
        F.count("*").alias("texts"), *(F.percentile_approx(
            f"{m}_level", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"{m}_q") for m in measures)))
    whole = quartiles.filter("of is not null and of_size is null").select(
        F.col("of").alias("whole_of"), *(F.col(f"{m}_q").alias(f"{m}_whole") for m in measures))
    classes = quartiles.filter(F.col("of_size").isNotNull())
    own = F.coalesce("texts", F.lit(0)) / (F.coalesce("texts", F.lit(0)) + HALF_OWN)
    inside = F.lit(True)
    for m, least in zip(measures, [*LEAST_SPREAD.values()] * len(vocabularies)):
        q = [F.coalesce(F.col(f"{m}_q")[i] * own, F.lit(0.0)) + F.col(f"{m}_whole")[i] * (1 - own) for i in range(3)]
        spread = F.greatest((q[2] - q[0]) / 1.349,
                            least * (1 + F.sqrt(SHORT / F.greatest("n_words", F.lit(1)))))
        inside &= F.coalesce(F.abs(F.col(f"{m}_level") - q[1]) <= BAND * spread, F.lit(True))
    return (level.join(bounded_broadcast(whole), F.col("band") == F.col("whole_of"), "left")
            .join(bounded_broadcast(classes), (F.col("band") == F.col("of")) & (F.col("size") == F.col("of_size")), "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .select("doc_id", "band", *COUNTS, *measures, "base_failed", "kept"))


def script(text: str) -> str:
    """The script of most of the letters, as Unicode names it; "none" without letters."""
    letters = Counter(c for c in text if c.isalpha())
    found: Counter = Counter()
    for letter, n in letters.items():
        found[unicodedata.name(letter, "unknown").split()[0].lower()] += n
    return max(sorted(found), key=found.get, default="none")


def text_counts(texts: list[str], raw: list[bytes]) -> tuple[np.ndarray, ...]:
    """The columns of COUNTS."""
    hashes, words = word_hashes(raw)
    owner = np.repeat(np.arange(len(raw)), words)
    windows = rolling_words(hashes, 3)
    start = np.flatnonzero(owner[:len(windows)] == owner[2:]) if len(windows) else np.zeros(0, np.int64)
    # One text's windows only: its number is part of the key.
    key = windows[start] ^ (owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, times = np.unique(key, return_inverse=True, return_counts=True)
    again = start[times[group] > 1]
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[again + i] = True
    repeated = np.bincount(owner[covered], minlength=len(raw))
    chars = [len(t) - sum(map(t.count, WHITE)) for t in texts]
    symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
    return words, np.array(chars), np.array(symbols), np.array([_repeated_lines(t) for t in raw]), repeated


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=4)
def vocabulary(kind: str, content: bytes) -> Vocabulary:
    """A vocabulary from the content of its file; a Python worker keeps it for its next tasks."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return Vocabulary(lambda words: model.encode(words, num_threads=1),
                          [model.is_byte(i) for i in range(model.get_piece_size())])
    if kind == ".tiktoken":
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        encoding = Encoding("words", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})
        partial = np.zeros(max(ranks.values()) + 1, bool)
        partial[[rank for token, rank in ranks.items() if not _whole(token)]] = True
        width = np.zeros(len(partial), np.int64)
        width[list(ranks.values())] = list(map(len, ranks))

        def encode(words: list[str]) -> list[list[int]]:
            """Within a text, a word's first token holds the space before it, and none reaches into the next word.

            Only a wide space at the start of a word could join one before it, so such words are read alone."""
            together = [w for w in words if not w[:1].isspace()]
            ids = encoding.encode_ordinary("".join(" " + w for w in together))
            ends = np.cumsum([1 + len(w.encode()) for w in together])
            cuts = [0, *np.searchsorted(np.cumsum(width[np.array(ids, int)]), ends, "right").tolist()]
            found = (ids[a:b] for a, b in pairwise(cuts))
            return [encoding.encode_ordinary(" " + w) if w[:1].isspace() else next(found) for w in words]

        return Vocabulary(encode, partial)
    raise ValueError(f"no vocabulary of this kind is known: {kind}")


def _whole(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def different_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, list[int]]:
    """The different words of all texts, which of them each word is, and how many words each text has."""
    words = [t.split() for t in texts]
    found = pa.array(list(chain.from_iterable(words)), pa.binary()).dictionary_encode()
    return found.dictionary.cast(pa.string()).to_pylist(), found.indices.to_numpy(), list(map(len, words))


class Vocabulary:
    """Tokens of single words; each different word of some texts is encoded once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], is_byte: list[bool] | np.ndarray):
        self.encode = encode
        self.is_byte = np.array(is_byte)

    def measures(self, texts: list[bytes], words: tuple[list[str], np.ndarray, list[int]] | None = None
                 ) -> tuple[np.ndarray, ...]:
        """The measures in the order of LEAST_SPREAD; NaN for a text without tokens.

        ``words`` are the ``different_words`` of the texts, if they are known."""
        different, which, n_words = words or different_words(texts)
        tokens = self.encode(different)
        length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        # The tokens of each different word are copied to wherever it stands.
        times = length[which]
        first = (np.cumsum(length) - length)[which] - (np.cumsum(times) - times)
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, length.sum())[np.repeat(first, times) + np.arange(times.sum())]
        owner = np.repeat(np.repeat(np.arange(len(texts)), n_words), times)
        count = np.bincount(owner, minlength=len(texts))
        chars = np.array([len(t.decode()) - sum(map(t.count, map(str.encode, WHITE))) for t in texts])
        size = len(self.is_byte)
        pairs, times = np.unique(owner * size + ids, return_counts=True)
        # Entropy of n tokens: log n less the mean of log(times) over all tokens.
        inner = np.bincount(pairs // size, times * np.log(times), minlength=len(texts))
        with np.errstate(divide="ignore", invalid="ignore"):
            entropy = np.where(count > 1, 1 - inner / count / np.log(count), np.where(count == 1, 1.0, np.nan))
            return (chars / np.where(count, count, np.nan),
                    np.bincount(owner, self.is_byte[ids], minlength=len(texts)) / np.where(count, count, np.nan),
                    entropy)
