"""Text encoding with a ``tokenizers`` vocabulary and a per-task cache of tokenized words."""

from __future__ import annotations

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tailrace.llm.batches import from_bytes, to_bytes
from tailrace.llm.words import byte_classes, classify_bytes, vocabulary_indices

# Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 32 * 2**20

# The last class matches the leading bytes of all other characters that cannot be whitespace.
_BYTE_CLASSES = byte_classes(
    rb"[ \n]", rb"[A-Za-z]", rb"[.,;:!?]", rb"[^\x00-\x20\xC2\xE1-\xE3]"
)
_GAP, _LETTER, _PUNCTUATION = 1, 2, 3

# Latin, Greek and Cyrillic letters. Normalization never combines these with an adjacent letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PROBE_TEXT = (
    "It's one of  the 12 345\n\nBest,\n isn't it?!\tNew York   é ΟΣ 中 文 . . end. "
)


class Encoder:
    """Encodes texts as token ids, appending ``end_id`` to each.

    Most tokenizers never merge across the whitespace before a word or the punctuation after it, so
    words can be tokenized independently, cached and concatenated. Purely alphabetic words also skip
    pre-tokenization and go straight to the tokenizer's model. If these fast paths change the result
    on a probe text, the encoder falls back to tokenizing whole texts. Executors do not need the
    vocabulary file.
    """

    def __init__(self, tokenizer_file: str, end_id: int = 0) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._spellings = self._learn_spellings()
        self._forget()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # An added token terminates the preceding text segment, including any whitespace run.
        leading_bytes = {token.encode()[0] for token in added_tokens}
        self._classes = bytes(
            0 if byte in leading_bytes else class_id
            for byte, class_id in enumerate(_BYTE_CLASSES)
        )
        probe_text = " x\n\n".join([_PROBE_TEXT, _LETTERS, *added_tokens])
        data, offsets = to_bytes(pa.array([probe_text]))
        self._by_word = True
        token_bytes, _ = to_bytes(
            self._tokenize(from_bytes(data, self._word_cuts(data, offsets)))
        )
        self._by_word = token_bytes.view(TOKEN_ID_DTYPE).tolist() == self._encode_whole(
            probe_text
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, offsets = to_bytes(texts)
        boundaries = (
            self._word_cuts(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = pc.dictionary_encode(from_bytes(data, boundaries))
        token_bytes, word_offsets = to_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        token_ids = np.insert(
            token_bytes.view(TOKEN_ID_DTYPE), text_offsets[1:], self.end_id
        )
        return token_ids, text_offsets + np.arange(len(text_offsets))

    def _learn_spellings(self) -> dict[int, str]:
        """Map mid-word letters and a leading space to their normalized, pre-tokenized forms."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        probes = {letter: preprocess(f"a{letter}a") for letter in _LETTERS}
        char_map = {
            ord(letter): pieces[0][1:-1]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        return char_map | {ord(" "): "".join(preprocess(" a"))[:-1]}

    def _forget(self) -> None:
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = vocabulary_indices(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenize(new_words)])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.large_string())
        letters = "".join(map(chr, self._spellings)).strip() or "a"
        fast_path_mask = pc.and_(
            pc.match_substring_regex(words, f"^ ?[{letters}]+$"), self._by_word
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        token_ids, offsets = array("I"), [0]
        for word, use_fast_path in zip(
            words.to_numpy(False), fast_path_mask.to_numpy(False), strict=True
        ):
            if use_fast_path:
                token_ids.extend(
                    [token.id for token in tokenize(word.translate(char_map))]
                )
            else:
                token_ids.extend(self._encode_whole(word))
            offsets.append(len(token_ids))
        return from_bytes(np.array(token_ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        class_ids = classify_bytes(data, self._classes)
        lookahead = np.append(class_ids, np.uint8(0))
        lookahead[offsets] = 0
        is_boundary = np.append((class_ids == _GAP) & (lookahead[1:] > _GAP), True)
        is_boundary[1:] |= (class_ids == _LETTER) & (lookahead[1:] == _PUNCTUATION)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)
