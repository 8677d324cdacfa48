"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.tasks import lengths_to_offsets, concat_ranges

TOKEN_TYPE = np.dtype("<u4")

WORD_CACHE_SIZE = 1 << 19
MAX_CACHED_WORD_LENGTH = 32
WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that produces the same ids as the tokenizer with ``add_special_tokens=False``.

    Byte-level tokens never span word boundaries, so each distinct word is encoded once and the
    results are kept in a bounded cache. Other tokenizers bypass the cache and encode the full
    texts directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[bytes, bytes] = {}
        self._token_bytes = None
        if _supports_word_caching(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts have no tokens."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

        words, first_word_indices = _pretokenize(texts)
        words = words.dictionary_encode()
        encoded = self._encode_distinct(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_TYPE.itemsize
        )
        codes = words.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), TOKEN_TYPE)[
            concat_ranges(lengths_to_offsets(sizes)[codes], sizes[codes])
        ]
        return ids, np.diff(lengths_to_offsets(sizes[codes])[first_word_indices])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_TYPE)

    def _encode_distinct(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._remembered.get, words))
        newly_encoded = self._encode_new(
            [word for word, ids in zip(words, cached) if ids is None]
        )
        cacheable = (
            item
            for item in newly_encoded.items()
            if len(item[0]) <= MAX_CACHED_WORD_LENGTH
        )
        self._remembered.update(
            islice(cacheable, WORD_CACHE_SIZE - len(self._remembered))
        )
        return [
            newly_encoded[word] if ids is None else ids
            for word, ids in zip(words, cached)
        ]

    def _encode_new(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode uncached words. Those safe to concatenate are encoded together, then split by byte length."""
        encoded, joinable = {}, []
        for word in words:
            if word.startswith(b" ") and not word.decode()[-1].isspace():
                joinable.append(word)
            else:
                encoded[word] = self._ids(word.decode()).tobytes()
        for batch_start in range(0, len(joinable), WORDS_PER_CALL):
            batch = joinable[batch_start : batch_start + WORDS_PER_CALL]
            ids = self._ids(b"".join(batch).decode())
            offsets = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(list(map(len, batch))),
            )
            id_bytes, offsets = ids.tobytes(), (offsets * TOKEN_TYPE.itemsize).tolist()
            encoded.update(
                zip(
                    batch,
                    [id_bytes[start:end] for start, end in zip(offsets, offsets[1:])],
                )
            )
        return encoded


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(Tokenizer.from_str(definition))


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            tokenizer.token_to_id(symbol) is not None for symbol in ByteLevel.alphabet()
        )
        and all(
            all("!" <= char <= "~" for char in token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. Return the words as bytes and the index of each text's first word.

    Splits only where a byte-level tokenizer is guaranteed to: before a space with a visible ASCII
    character on at least one side, and around a newline with one on both sides.
    """
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(content, np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    next_is_visible = np.append(is_visible[1:], False)
    next_is_visible[text_offsets[1:] - 1] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (is_visible[:-1] | next_is_visible[1:])
    single_newlines = (
        np.flatnonzero((data[1:] == 0x0A) & is_visible[:-1] & next_is_visible[1:]) + 1
    )
    is_boundary[single_newlines] = is_boundary[single_newlines + 1] = is_boundary[
        text_offsets
    ] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)
