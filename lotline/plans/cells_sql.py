"""DuckDB SQL expression builders that parse raw values, shared by the jobs' reference queries."""

from lotline.functions.addresses import ABBREVIATIONS

CUTOFF = "DATE '2026-01-15'"
_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def text(cell: str) -> str:
    return f"nullif({trim_whitespace(cell)}, '')"


def code(cell: str) -> str:
    return rf"nullif(regexp_replace({trim_whitespace(cell)}, '\.0$', ''), '')"


def collapse_whitespace(cell: str) -> str:
    return f"regexp_replace({text(cell)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def title(cell: str) -> str:
    runs = rf"regexp_extract_all({text(cell)}, '\p{{L}}+|\P{{L}}+')"
    return f"list_aggr([upper(run[1]) || lower(run[2:]) FOR run IN {runs}], 'string_agg', '')"


def party(cell: str) -> str:
    return collapse_whitespace(f"translate(upper({cell}), '.,', '')")


def key(cell: str) -> str:
    return f"nullif(upper(regexp_replace({cell}, '[^0-9A-Za-z]', '', 'g')), '')"


def parse_strict_number(cell: str, sql_type: str = "DOUBLE") -> str:
    return rf"TRY_CAST(regexp_extract({trim_whitespace(cell)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS {sql_type})"


def exact(cell: str) -> str:
    return parse_strict_number(cell, "DECIMAL(36,12)")


def number(cell: str) -> str:
    return parse_strict_number(f"replace({cell}, ',', '')")


def half_even(value: str) -> str:
    return f"[TRY_CAST(if(abs(v % 2) = 0.5, trunc(v), round(v)) AS BIGINT) FOR v IN [{value}]][1]"


def whole(cell: str) -> str:
    return half_even(exact(f"replace({cell}, ',', '')"))


def parse_timestamp(cell: str) -> str:
    matched = rf"regexp_extract({trim_whitespace(cell)}, '^(\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{{8}}|\d\d?/\d\d?/\d{{4}})$')"
    return f"try_strptime({matched}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y%m%d', '%m/%d/%Y'])"


def date(cell: str) -> str:
    return f"{parse_timestamp(cell)}::DATE"


def sum_non_null(*amounts: str) -> str:
    return f"list_sum([{', '.join(amounts)}])"


def parcel_number(**widths: int) -> str:
    padded = [
        f"lpad({name}, greatest({width}, length({name}))::INT, '0')"
        for name, width in widths.items()
    ]
    return " || '-' || ".join(padded)


def decode_labels(value: str, labels: dict[str, str], default: str = "NULL") -> str:
    cases = " ".join(
        f"WHEN '{raw_code}' THEN '{label}'" for raw_code, label in labels.items()
    )
    return f"CASE {value} {cases} ELSE {default} END"


def address(street: str, city: str, state: str, zip_code: str) -> str:
    tokens = rf"regexp_extract_all(upper(concat_ws(' ', {street})), '[\pL\pN_/]+')"
    street_expr = f"list_aggr([{decode_labels('token', ABBREVIATIONS, 'token')} FOR token IN {tokens}], 'string_agg', ' ')"
    city_expr = rf"list_aggr(regexp_extract_all(upper({city}), '[\pL\pN_]+'), 'string_agg', ' ')"
    zip5 = f"nullif(regexp_replace({zip_code}, '[^0-9]', '', 'g')[:5], '')"
    return f"{street_expr} || concat(', ' || {city_expr}, ', ' || nullif(concat_ws(' ', upper({text(state)}), {zip5}), ''))"


def build_select_list(parser, mapping: str) -> str:
    """Build a select list by applying ``parser`` to whitespace-separated ``raw`` or ``raw>alias`` entries."""
    pairs = [entry.split(">") for entry in mapping.split()]
    return ", ".join(f'{parser(f'"{pair[0]}"')} AS "{pair[-1]}"' for pair in pairs)


def first(query: str, keys: str, order: str = "row_no") -> str:
    """Build SQL that keeps the first row of ``query`` per ``keys``, dropping rows whose first key is null."""
    return f"""
        SELECT * FROM ({query}) WHERE {keys.split(",")[0]} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"""
