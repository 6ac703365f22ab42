"""Tokenizer path resolution. Tokenizer files are read once on the driver and shipped to executors in task closures."""

import os
from pathlib import Path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of file ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(folder) / name
