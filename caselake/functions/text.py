"""SQL expressions for cleaning string values."""

from collections.abc import Iterable

from caselake.functions.expressions import is_in


def normalize_text(text: str) -> str:
    """Lowercase and trim spaces so emails and names can be compared. Tabs are preserved."""
    return f"lower(trim({text}))"


def null_if_in(text: str, null_tokens: Iterable[str]) -> str:
    """Replace tokens that represent a missing value with null."""
    return f"if({is_in(text, null_tokens)}, NULL, {text})"
