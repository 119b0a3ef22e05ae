"""SQL expressions for parsing and building object keys and URLs."""

from caselake.functions.expressions import literal


def file_stem(key: str) -> str:
    """Extract the file name without its directory or final extension."""
    return rf"regexp_replace(substring_index({key}, '/', -1), r'\.[^.]*\z', '')"


def has_suffix(key: str, suffix: str, any_case: bool = True) -> str:
    """Check whether the key ends with ``suffix``, which should be given in lowercase."""
    if not any_case:
        return f"endswith({key}, {literal(suffix)})"
    return rf"({key} RLIKE r'(?i)\Q{suffix}\E\z')"


def landed_key(prefix: str, stem: str) -> str:
    """Build the object key of a landed Parquet file from ``prefix`` and the input's stem."""
    return f"concat({literal(prefix)}, {stem}, '.parquet')"


def strip_prefix(text: str, prefix: str) -> str:
    """Remove the leading ``prefix``, or return null if the text does not start with it."""
    return f"if(startswith({text}, {literal(prefix)}), substr({text}, {len(prefix) + 1}), NULL)"


def url_bucket(url: str) -> str:
    """Extract the bucket name, between the URL's scheme and the next slash."""
    return f"regexp_extract({url}, '^[^:/]*://([^/]*)', 1)"


def decode_path(uri: str) -> str:
    """Decode a percent-encoded URI to its storage path."""
    return f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"


def unquote_etag(etag: str) -> str:
    """Strip the double quotes that object stores put around an ETag."""
    return f"btrim({etag}, '\"')"
