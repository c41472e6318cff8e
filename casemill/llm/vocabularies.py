"""Tokenizer file loading. Only the driver reads the files; tasks receive their bytes."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``, if set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
