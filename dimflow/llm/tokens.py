"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Encoding dominates the cost of every job that needs token ids, and most words
of a corpus are repeats. For tokenizers that split at white space before they
merge, :func:`encode_texts` therefore encodes each distinct word of a chunk
once and assembles the texts from the results.
"""

from __future__ import annotations

import functools
import json
import os
import string
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dimflow.llm.words import as_strings, split_words

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@functools.lru_cache(maxsize=4)
def splits_at_white_space(path: str) -> bool:
    """Whether white space always ends a word and never reaches the model."""
    with open(path, encoding="utf-8") as file:
        steps = (json.load(file).get("pre_tokenizer") or {}).get("pretokenizers", [])
    return any(s["type"] == "Split" and s.get("invert") and s.get("behavior") == "Removed" for s in steps)


def _byte_letters() -> dict[int, str]:
    """Byte-level models write each byte as one letter: printable ones as themselves, others from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def _merge_letters(tokenizer: Tokenizer, word: str) -> tuple[int, ...] | None:
    """Ids of a word of letters straight from the merge model, or None if normalising may change it.

    Skipping the normaliser's bookkeeping makes this several times faster.
    """
    if word.isascii():
        return tuple([token.id for token in tokenizer.model.tokenize(word.lower())])
    lowered = word.lower()
    if "Σ" in word or not lowered.isalpha() or not unicodedata.is_normalized("NFC", word):
        return None
    mapped = lowered.encode().decode("latin-1").translate(_LETTERS)
    return tuple([token.id for token in tokenizer.model.tokenize(mapped)])


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Ids of each word as a list array.

    Punctuation after a letter is a word of its own to the tokenizer, so a
    word is looked up in two parts and each part is encoded once.
    """
    known: dict[str, tuple[int, ...]] = {"": ()}

    def encoded(part: str) -> tuple[int, ...]:
        found = known.get(part)
        if found is None:
            found = _merge_letters(tokenizer, part) if part.isalpha() else None
            if found is None:
                found = tuple(tokenizer.encode(part, add_special_tokens=False).ids)
            known[part] = found
        return found

    ids = array("I")
    ends = array("i", [0])
    for word in words.to_pylist():
        core = word.rstrip(string.punctuation)
        # A letter may become several characters in lower case, the last of which joins the punctuation.
        if core.isalpha() and core.lower().isalpha():
            ids.extend(encoded(core))
            ids.extend(encoded(word[len(core) :]))
        else:
            ids.extend(encoded(word))
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.uint32()))


def _assemble(lists: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated lists ``codes`` and the length of each."""
    taken = lists.take(pa.array(codes))
    sizes = pc.list_value_length(taken).to_numpy(zero_copy_only=False).astype(np.int64)
    return taken.flatten().to_numpy(zero_copy_only=False), sizes


def encode_texts(path: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts (uint32, end to end) and the offsets of each text.

    Equal to encoding every whole text without added special tokens. Null
    texts count as empty.
    """
    tokenizer = load_tokenizer(path)
    texts = as_strings(texts)
    if not splits_at_white_space(path):
        encoded = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        offsets = np.concatenate([[0], np.cumsum([len(e.ids) for e in encoded], dtype=np.int64)])
        return np.fromiter((i for e in encoded for i in e.ids), np.uint32, int(offsets[-1])), offsets
    words = split_words(texts)
    by_word = encode_words(tokenizer, words.vocabulary)
    ids, lengths = _assemble(by_word, words.codes)
    return ids, np.concatenate([[0], np.cumsum(lengths)])[words.offsets]
