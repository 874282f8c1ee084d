"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dwellmark.llm.arrays import Ragged
from dwellmark.llm.texts import contains_pattern, split_words

_CACHED_WORDS = 1 << 20

# Latin letters with optional trailing punctuation. The lowercase stem and the punctuation are cached separately.
_MARKS = "[!#$%&*,.:;?]"
_PLAIN_WORD = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_MARKS}*$"
_STEM = "^[a-zß-öø-ÿ]+$"

# Per-word encoding is only used if it produces the same ids as full-text encoding on this sample.
_PROBE = " It's a  TEST,\tisn't it?!\n\nÉté: Straße... Über### 12 345, x%&*$; \r\n"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    The file is read at construction and serialized with the tasks. If the tokenizer ignores case and
    whitespace, each distinct word is tokenized once per task and cached, which is several times faster.
    Otherwise texts are encoded in full.
    With ``special_as_text``, special tokens that appear in a text are treated as ordinary text.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        return self._by_words(texts) if self._ignores_layout else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _ignores_layout(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not all(
            re.fullmatch(r"[<\[]\S+[>\]]", token.content) for token in added_tokens
        ):
            return False
        probe = pa.array([_PROBE])
        return np.array_equal(self._by_words(probe).values, self._whole(probe).values)

    def _whole(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return Ragged.of_sizes(np.concatenate(ids), np.array([len(row) for row in ids]))

    def _by_words(self, texts: pa.Array) -> Ragged:
        words = split_words(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), f"{_MARKS}+$", r" \0"
        )
        stems = split_words(
            pc.if_else(
                contains_pattern(words.vocabulary, _PLAIN_WORD),
                normalized,
                words.vocabulary,
            )
        )
        return _concat_token_ids(
            _concat_token_ids(self._remembered(stems.vocabulary), stems.codes),
            words.codes,
        )

    def _remembered(self, words: pa.Array) -> Ragged:
        """Look up the token ids of distinct words in the cache, tokenizing and caching any misses."""
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._tokenized(merged.dictionary[n_cached:])
        ids = np.append(self._ids.values, new_ids.values)
        sizes = np.append(self._ids.sizes, new_ids.sizes)
        self._words, self._ids = merged.dictionary, Ragged.of_sizes(ids, sizes)
        return self._ids.take(merged.indices.to_numpy()[n_cached:])

    def _tokenized(self, words: pa.Array) -> Ragged:
        """Tokenize words, passing stems directly to the model.

        Stems need no normalization or pre-tokenization, which dominate the run time.
        """
        tokenizer = self._tokenizer
        tokenize_stem = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids, offsets = [], [0]
        for word, is_stem in zip(
            words.to_pylist(), contains_pattern(words, _STEM).tolist()
        ):
            if is_stem:
                ids += [token.id for token in tokenize_stem(word.translate(char_map))]
            else:
                ids += tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.uint32), np.array(offsets))

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from the first 256 code points to their pre-tokenized form."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        chars = list(map(chr, range(256)))
        return (
            [
                "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(char))
                for char in chars
            ]
            if pre_tokenizer
            else chars
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = Ragged.of_sizes(np.empty(0, np.uint32), np.empty(0, np.int64))


def _concat_token_ids(ids: Ragged, indices: Ragged) -> Ragged:
    """For each row of ``indices``, concatenate the rows of ``ids`` that it references."""
    gathered = ids.take(indices.values)
    return Ragged(gathered.values, gathered.offsets[indices.offsets])
