"""Encode texts with a `tokenizers` definition, caching the token ids of previously seen words."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tracklode.llm.words import group_ids_by_text, split_words, stays_whole

# Size limit for each Python worker's cache of words and their token ids.
CACHE_BYTES = 48 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Pipeline steps of a lowercasing word-level tokenizer. They drop whitespace, treat a run of letters as one
# word and transform each letter independently, so such a tokenizer can be applied one word at a time.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class TextEncoder:
    """Encoder that produces the same ids as the tokenizer, without special tokens, truncation or padding.

    Supports any tokenizer. Word-level tokenizers run several times faster because each distinct word is encoded once.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_level(json.loads(definition))
        self._merge = self._tokenizer.model.tokenize
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._spellings: dict[str, str | None] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            return pa.array(
                [self._encode_fully(text) for text in texts.to_pylist()],
                _TOKEN_IDS_TYPE,
            )
        # Growing the cache copies it, so release the old buffers that the allocator would otherwise retain.
        pa.default_memory_pool().release_unused()
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        return group_ids_by_text(
            words.offsets,
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        # Build the hash table on the smaller side and probe it with the cached words.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    [self._encode_word(word) for word in cache_misses.to_pylist()],
                    _TOKEN_IDS_TYPE,
                ),
            ]
        )
        if self._words.nbytes + cache_misses.nbytes + ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _encode_fully(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode a word. Plain alphabetic words go directly to the model, which is much faster than the full pipeline."""
        word = word.lstrip(" ")
        if word.isalpha() and word.isascii():
            return [token.id for token in self._merge(word.lower())]
        if word.isalpha() and unicodedata.is_normalized("NFC", word):
            for letter in set(word).difference(self._spellings):
                self._spellings[letter] = self._spell(letter)
            if all(encoded_letters := list(map(self._spellings.get, word))):
                return [token.id for token in self._merge("".join(encoded_letters))]
        return self._encode_fully(word)

    def _spell(self, letter: str) -> str | None:
        """Return a letter's normalized, pre-tokenized form inside a word, or None if it would split the word."""
        normalized = self._tokenizer.normalizer.normalize_str(f"x{letter}x")
        (word, _), *extra_splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(
            normalized
        )
        return None if extra_splits else word[1:-1]


def _is_word_level(config: dict) -> bool:
    steps_match = all(
        config[name] == steps for name, steps in _WORD_LEVEL_STEPS.items()
    )
    added_tokens_compatible = all(
        stays_whole(token) and not token["normalized"]
        for token in config["added_tokens"]
    )
    no_alphabetic_added_tokens = not any(
        token["content"].isalpha() for token in config["added_tokens"]
    )
    return (
        steps_match
        and added_tokens_compatible
        and no_alphabetic_added_tokens
        and not config["model"].get("dropout")
    )
