"""Load pretrained tokenizer files. Their contents are serialized with the job, so executors need no local copy."""

import os
from pathlib import Path

from tokenizers import Tokenizer


def read_tokenizer_file(path: str) -> bytes:
    """Read a file on the driver. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a ``tokenizers`` definition with truncation and padding disabled, and parallelism off by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_each(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """Return the token ids of each word without adding special tokens."""
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to their byte values.

    Visible Latin-1 bytes represent themselves. The rest are assigned consecutive code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


CHAR_TO_BYTE = _build_char_to_byte_map()


def entry_bytes(entry: str) -> bytes:
    """Convert a byte-level vocabulary entry to bytes, falling back to UTF-8 if it contains unmapped characters."""
    if set(entry) <= CHAR_TO_BYTE.keys():
        return bytes(map(CHAR_TO_BYTE.get, entry))
    return entry.encode()


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer config uses the standard byte-level regex with no normalizer or prefix space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and config["normalizer"] is None
