"""Language identification of texts that may mix languages.

A word's script (by Unicode range) leaves the languages that are written in it.
Each remaining language scores the word by its hashed character n-grams. A
Viterbi search over the words, with a penalty for every switch, then labels
spans of one language each; a text's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import LETTERS, Block, Words, map_blocks, mix, prefix_hashes, words
from tarmac.sources.tables import read_table

#: First code points of script ranges and the script from there on; 0 is Latin.
SCRIPTS = ((0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0780, 6), (0x0900, 7),
           (0x0E00, 8), (0x0E80, 6), (0x10A0, 9), (0x1100, 10), (0x1200, 6), (0x1E00, 0), (0x1F00, 1), (0x2000, 0),
           (0x2E80, 11), (0x3040, 12), (0x3100, 11), (0xA000, 6), (0xAC00, 10), (0xD7B0, 6), (0xF900, 11), (0xFB00, 6),
           (0xFF00, 0), (0x20000, 11))
N_SCRIPTS = 13
#: Cells that character n-grams are hashed to.
CELLS = 1 << 16
#: Log-probability that a switch of language between two words costs.
SWITCH = 6.0
_SCRIPT_FIRST = np.array([first for first, _ in SCRIPTS])
_SCRIPT = np.array([script for _, script in SCRIPTS])


@cache
def _is_letter() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def wide_characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code point of every character outside ASCII."""
    data, n = block.data, len(block.data)
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return lead, lead
    follow = [data[np.minimum(lead + j, n - 1)].astype(np.int64) & 0x3F for j in (1, 2, 3)]
    b = data[lead].astype(np.int64)
    point = np.where(b < 0xE0, (b & 0x1F) << 6 | follow[0],
                     np.where(b < 0xF0, (b & 0x0F) << 12 | follow[0] << 6 | follow[1],
                              (b & 0x07) << 18 | follow[0] << 12 | follow[1] << 6 | follow[2]))
    return lead, np.minimum(point, 0x10FFFF)


def word_scripts(block: Block, found: Words) -> np.ndarray:
    """Script of each word, by its characters outside ASCII or else Latin."""
    out = np.zeros(len(found.starts), dtype=np.int64)
    lead, point = wide_characters(block)
    if not len(lead) or not len(out):
        return out
    script = _SCRIPT[np.searchsorted(_SCRIPT_FIRST, point, side="right") - 1]
    word = np.searchsorted(found.starts, lead, side="right") - 1
    inside = (word >= 0) & (lead < found.ends[word])
    np.maximum.at(out, word[inside], script[inside])
    return out


def letter_words(block: Block) -> Words:
    """Words of letters and digits that hold at least one letter."""
    found = words(block, LETTERS)
    letter = (LETTERS[block.data] >= 0x61) & (block.data < 0x80)
    lead, point = wide_characters(block)
    if len(lead):
        letter[lead] = _is_letter()[point]
    count = np.concatenate([[0], np.cumsum(letter)])
    keep = count[found.ends] > count[found.starts]
    return Words(found.hashes[keep], found.starts[keep], found.ends[keep],
                 np.concatenate([[0], np.cumsum(keep)])[found.offsets])


def word_cells(block: Block, found: Words) -> np.ndarray:
    """Cells of each word's n-grams: the word, its beginning and its end; words x 4."""
    back = Words(found.hashes, np.maximum(found.ends - 3, found.starts), found.ends, found.offsets)
    kinds = [found.hashes, prefix_hashes(block, found, 2, LETTERS), prefix_hashes(block, found, 3, LETTERS),
             mix(prefix_hashes(block, back, 3, LETTERS))]
    return np.stack([(h & np.uint64(CELLS - 1)).astype(np.int64) for h in kinds], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of cells (cells x languages), and which languages use each script."""

    languages: Sequence[str]
    cells: np.ndarray
    written_in: np.ndarray


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Fit on ``texts`` (text, lang); rows where either is null are ignored.

    All texts count; every task sends one count per language and cell. The
    table has as many rows as there are languages times 65,549.
    """
    size = CELLS + N_SCRIPTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def add(block: Block) -> None:
            found = letter_words(block)
            doc = np.repeat(np.arange(len(block)), found.counts)
            names, code = np.unique(np.array(block.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
            cells, script = word_cells(block, found), word_scripts(block, found)
            for i, name in enumerate(names):
                own = code[doc] == i
                total = totals.setdefault(name, np.zeros(size, np.int64))
                total += np.bincount(cells[own].ravel(), minlength=size)
                total += np.bincount(CELLS + script[own], minlength=size)

        for _ in map_blocks(add)(batches):
            pass
        for name, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch({"lang": [name] * len(some), "cell": some, "n": total[some]})

    found = (texts.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
             .mapInArrow(count, "lang string, cell bigint, n bigint")
             .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    table = np.zeros((size, len(languages)))
    table[found["cell"].to_numpy(np.int64), np.searchsorted(languages, found["lang"])] = found["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    written_in = scripts > 0.001 * scripts.sum(axis=0)
    return LanguageModel(languages, np.log(cells / cells.sum(axis=0)), written_in)


def best_path(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word when each switch costs ``switch``.

    ``scores`` is words x languages, ``offsets`` cuts it into texts. All texts
    advance by one word at a time, the longest first, so that a step is one
    array operation over the texts that are still running.
    """
    n, k = scores.shape
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, left = offsets[:-1][order], lengths[order]
    running = np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), side="left")
    came = np.zeros((n, k), dtype=np.int16)
    total = np.zeros((len(order), k))
    for step, m in enumerate(running):
        at = first[:m] + step
        now = total[:m]
        best = now.argmax(axis=1)
        leap = now[np.arange(m), best][:, None] - switch
        change = now < leap
        came[at] = np.where(change, best[:, None], np.arange(k))
        total[:m] = np.where(change, leap, now) + scores[at]
    path = np.zeros(n, dtype=np.int16)
    state = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        m = running[step]
        at = first[:m] + step
        path[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document, and how sure it is.

    Returns doc_id, lang_pred, score (the share of the text's letters in spans
    of that language) and n_spans. A text that is null or has no letters, and
    any text when the model knows no language, gives ``und`` with score 0. Ties
    go to the language first in order; rows without doc_id are left out; other
    columns are ignored.
    """
    languages = np.array([*model.languages, "und"], dtype=object)
    k = len(model.languages)

    def identify(block: Block) -> pa.RecordBatch:
        found = letter_words(block)
        share = np.zeros((len(block), k + 1))
        spans = np.zeros(len(block), np.int64)
        if k and len(found.starts):
            scores = sum(model.cells[c] for c in word_cells(block, found).T)
            allowed = model.written_in[word_scripts(block, found)]
            scores[~allowed & allowed.any(axis=1)[:, None]] -= 50.0
            path = best_path(scores, found.offsets)
            doc = np.repeat(np.arange(len(block)), found.counts)
            np.add.at(share, (doc, path), found.ends - found.starts)
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (doc[1:] != doc[:-1]) | (path[1:] != path[:-1])
            spans = np.bincount(doc[new], minlength=len(block))
        total = share.sum(axis=1)
        best = np.where(total > 0, share.argmax(axis=1), k)
        score = share[np.arange(len(block)), best] / np.maximum(total, 1)
        return pa.record_batch({"doc_id": block.column("doc_id"), "lang_pred": pa.array(languages[best], pa.string()),
                                "score": score, "n_spans": spans})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        map_blocks(identify), "doc_id bigint, lang_pred string, score double, n_spans bigint")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of ``documents``.

    The quarter of documents whose crc32(doc_id) leaves 2 when divided by 4 is
    held out: the model learns from the others only.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans")
