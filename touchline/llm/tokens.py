"""Document tokenization and chunking."""

import re
import string
from collections.abc import Iterator
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

ID_BYTES = 4

_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)
_TEXT_BATCH_SIZE = 1024
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_BYTES = 40

# Latin and Cyrillic letters with a single composed form and lowercase form, and punctuation that may follow a word.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x130), *range(0x410, 0x450)]),
    )
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). Other columns are ignored. Null text is treated as empty and yields only the EOS token. Duplicate
    rows and rows with a null id are chunked like any other. The tokenizer file only needs to exist on the driver.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def iter_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // ID_BYTES
        for start in range(0, n_tokens, max_length):
            length = min(max_length, n_tokens - start)
            yield doc_id, start, length, n_tokens, ids[
                start * ID_BYTES : (start + length) * ID_BYTES
            ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                Tokenizer.from_str(broadcast.value["definition"])
            )
        for batch in batches:
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
                sub_batch = batch.slice(offset, _TEXT_BATCH_SIZE)
                encoded = zip(
                    sub_batch["doc_id"].to_pylist(),
                    broadcast.value["encoder"].encode(sub_batch["text"]),
                )
                chunks = (
                    chunk
                    for doc_id, ids in encoded
                    for chunk in iter_chunks(doc_id, ids + _pack_ids([eos_id]))
                )
                yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)
            pa.default_memory_pool().release_unused()

    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class CachingEncoder(dict):
    """Tokenizer wrapper that caches packed token ids per word and clears the cache when it is full.

    A tokenizer that discards whitespace encodes a word the same way in any context. If it also lowercases and
    is byte-level, plain words can be passed directly to its model, skipping three quarters of the work. A probe
    string checks whether the tokenizer qualifies; if not, texts are encoded whole. Both paths give the same ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [
                "Two  words,\tit's 42\n\n",
                _LETTERS + _PUNCTUATION,
                *(f"a{suffix}" for suffix in (*_PUNCTUATION, *added_tokens)),
            ]
        )
        self.by_word = b"".join(
            self[word] for word in probe.encode().split()
        ) == self._whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        if not self.by_word:
            return [
                self._whole(text.decode(errors="replace")) for text in texts.to_pylist()
            ]
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        dict_encoded = words.values.view(pa.large_binary()).dictionary_encode()
        ids = pa.array(
            map(
                self.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ),
            pa.large_binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (word_match := _PLAIN_WORD.fullmatch(text)):
            ids = self._whole(text)
        elif n_punctuation := len(word_match[2]):
            ids = self[word[:-n_punctuation]] + self[word[-n_punctuation:]]
        elif text != text.lower():
            ids = self[text.lower().encode()]
        else:
            symbols = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_SYMBOLS)
            )
            ids = _pack_ids([token.id for token in self._model.tokenize(symbols)])
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
