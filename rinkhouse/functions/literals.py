"""SQL fragments that round-trip edge-case JSON literals through Spark's variant type without loss.

A variant stores a number exactly only if it has no exponent and at most 38 digits. Any other number becomes a
double, so `1e2` differs from `100` and `1e400` turns into a string. An unpaired surrogate becomes `?`.
Only the few documents that contain such literals are rewritten before parsing.
"""

INEXACT_NUMBER = r"\d(?:[eE][-+]?\d+\s*(?:[,\]}]|$)|[\d.]{38})"
SURROGATE = r"\\u[dD][89a-fA-F]"

_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^-"\d]++'
_ESCAPE_OR_TEXT = r"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\.|[^\\]++"
_VARIANT_DIGITS = 38


def expand_scientific_notation(json_sql: str, shield: bool = False) -> str:
    """Build SQL that rewrites the numbers in valid JSON text in plain decimal notation.

    Numbers too long for a variant are encoded as sentinel-prefixed strings if `shield` is set, otherwise left as is.
    """
    mantissa_sql = "regexp_replace(token, '[eE].*|[-.]', '')"
    tokens_sql = rf"""
        transform(regexp_extract_all({json_sql}, r'{_TOKEN}', 0), token -> named_struct(
            'text', token,
            'sign', regexp_extract(token, '^-', 0),
            'digits', trim(BOTH '0' FROM {mantissa_sql}),
            'power', try_add(
                try_cast(coalesce(regexp_substr(token, '(?<=[eE]).+'), '0') AS decimal(38)),
                length({mantissa_sql}) - length(trim(TRAILING '0' FROM {mantissa_sql}))
                    - length(regexp_extract(token, r'\.(\d+)')))))"""
    escaped_number_sql = """'"' || shield || coalesce(n.sign || n.digits || 'e' || n.power, n.text) || '"'"""
    return rf"""
        array_join(transform({tokens_sql}, n -> CASE
            WHEN n.text NOT RLIKE r'^[-\d]' THEN n.text
            WHEN n.digits = '' THEN '0'
            WHEN n.power BETWEEN 0 AND {_VARIANT_DIGITS} - length(n.digits)
                THEN n.sign || n.digits || repeat('0', int(n.power))
            WHEN n.power BETWEEN -{_VARIANT_DIGITS} AND -1 AND length(n.digits) <= {_VARIANT_DIGITS}
                THEN n.sign || regexp_replace(
                    lpad(n.digits, greatest(length(n.digits), 1 - int(n.power)), '0'),
                    '.{{' || -n.power || '}}$', '.$0')
            ELSE {escaped_number_sql if shield else "n.text"} END), '')"""


def canonicalize_json_lossless(json_sql: str) -> str:
    """Build SQL that canonicalizes valid JSON text, preserving literals that a variant can't represent.

    Those literals are escaped as sentinel-prefixed strings and restored after serialization. The sentinel, `shield`,
    is the SHA-256 digest of the text itself, so it can't collide with the content.
    """
    escaped_sql = f"""
        array_join(transform(
            regexp_extract_all({expand_scientific_notation(json_sql, shield=True)}, r'{_ESCAPE_OR_TEXT}', 0),
            piece -> IF(piece RLIKE r'^{SURROGATE}..$', shield || lower(substr(piece, 2)), piece)), '')"""
    restored_surrogates_sql = (
        rf"replace(to_json(try_parse_json({escaped_sql})), shield || 'u', r'\u')"
    )
    restored_numbers_sql = f"""regexp_replace({restored_surrogates_sql}, '"' || shield || '([^"]+)"', '$1')"""
    return (
        f"transform(array(sha2({json_sql}, 256)), shield -> {restored_numbers_sql})[0]"
    )
