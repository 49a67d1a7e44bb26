"""The JSON specs shipped with the library: CSV column lists and flattening transforms."""

import json
from importlib.resources import files


def load_spec(name: str) -> dict | list:
    """Load the bundled spec ``<name>.json``."""
    return json.loads(
        files(__name__).joinpath(f"{name}.json").read_text(encoding="utf-8")
    )
