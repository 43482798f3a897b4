"""Generate a small synthetic register covering the edge cases its schemas allow."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from rowloom.register import TABLE_SCHEMAS
from tests.json_model import random_line
from tests.support import make_arrow_table

_IDS = [1] * 12 + [0, -3, 2**53 + 1, 2**63 - 1, *range(2, 30)]
_LOOKUP_IDS = [str(lookup_id) for lookup_id in range(12)]
_PERSON_VALUES = {
    "id": list(map(str, _IDS)),
    "nome": ['"Ana Sá"', '"ana sa "', '"Ana Sa\\u0301"', '""', '"Rui Lobo"'],
    "doc": [
        '"012"',
        '"1.2"',
        '"000"',
        '""',
        "12",
        *(f'"{number}"' for number in range(100, 400)),
    ],
    "score": ["-1", "0", "99", "100", "1000"],
    "city": _LOOKUP_IDS,
    "birth_city": _LOOKUP_IDS,
    "occupation": _LOOKUP_IDS,
    "changed_at": ["5", "5", "6", "-1"],
    "income": ["1.5", "2"],
    "active": ["true", "false"],
    "ID": ["1"],
    "a `b`.${c}'": ['"x"', "1"],
    "": ["1"],
}
_SCORE_VALUES = {
    "id": [*_PERSON_VALUES["id"][:-6], "77"],
    "doc": _PERSON_VALUES["doc"],
    "score1": ["-1", "0", "250", "999", "1000"],
    "model": ['"base"', '"Base"', '"base "', '""'],
    "scored_at": [
        "0",
        "86399",
        "86400",
        "1700000000",
        "1700000000000",
        "9999999999",
        "-5",
    ],
}
_LABELS = ['"A"', '"A"', '"A"', '"a"', '""', "5"]
_DICTIONARY_VALUES = {
    "id": _LOOKUP_IDS[:9],
    **dict.fromkeys(["name", "code", "state", "title"], _LABELS),
}
_CAST_INPUTS = [
    None,
    "",
    " 12 ",
    "12.0",
    "12.5",
    "1,50",
    "NaN",
    "TRUE",
    "yes",
    "9" * 20,
    "1700000000.25",
]
_TIMESTAMP_STRINGS = [
    *_CAST_INPUTS,
    "2023-02-30T00:00:00",
    "0001-01-01 00:00:00",
    "2023-06-25T23:27:30+05:30",
]
_FREE_TEXT_VALUES = [None, "", " ", "null", "a,b", 'say "hi" \\ \r\n  🌱', "\x00"]
_NEW_YEAR_MICROS = 1_704_067_200_000_000
_TIMESTAMPS = [
    0,
    -1,
    -(2**55),
    _NEW_YEAR_MICROS - 1,
    _NEW_YEAR_MICROS,
    _NEW_YEAR_MICROS + 1,
    _NEW_YEAR_MICROS + 10**12,
]
_NULLABLE_TIMESTAMPS = [None, *_TIMESTAMPS]
_UNKNOWN_ACCOUNT = 999
_CENTS = [None, None, 0, -5, 7, 2**40]


def _random_lines(rng, field_values, count):
    def well_formed_line():
        fields = (
            f'"{name}":{rng.choice(field_values[name])}'
            for name in field_values
            if rng.random() < 0.85
        )
        return "{" + ",".join(fields) + "}"

    def fuzzed_line():
        # Scores are summed and could overflow, so int64 boundary values are limited to the IDs above.
        return random_line(rng, field_values).replace("922337203685477580", "1")

    return [
        well_formed_line() if rng.random() < 0.7 else fuzzed_line()
        for _ in range(count)
    ]


def _random_batch_lines(rng, field_values, count, batch_ids):
    lines = enumerate(_random_lines(rng, field_values, count))
    return [
        (-1, 4, ""),
        *((line_id, rng.choice(batch_ids), line) for line_id, line in lines),
    ]


def _random_rows(rng, count, *column_values):
    """Generate rows with sequential IDs from 0, sampling each remaining column from its value list."""
    return [(row_id, *map(rng.choice, column_values)) for row_id in range(count)]


def _random_accounts(rng):
    lender_ids = [None, 99, 2, 3, *[1] * 30]
    party_ids = ([None, 55, *_IDS], [None, None, 1, 55], lender_ids, lender_ids)
    rates = [None, float("nan"), float("inf"), 0.0, 0.1, 0.3]
    defaulted_flags = [None, True, False, False]
    terms = (
        _FREE_TEXT_VALUES,
        _NULLABLE_TIMESTAMPS,
        _CENTS,
        rates,
        [None, 0, -1, 2, 12],
        defaulted_flags,
    )

    def random_account(n):
        previous_ids = [None, -7, n, n + 1, rng.randrange(1300), *[n - 1] * 12]
        return n, *map(rng.choice, (*party_ids, previous_ids, *terms))

    return [random_account(n) for n in range(1300) if n != _UNKNOWN_ACCOUNT]


def _random_payments(rng):
    account_ids = [None, _UNKNOWN_ACCOUNT, *[1] * 50, *range(2, 40)]
    payments = _random_rows(
        rng,
        4000,
        account_ids,
        _NULLABLE_TIMESTAMPS,
        _TIMESTAMPS,
        _CENTS,
        _FREE_TEXT_VALUES,
        _FREE_TEXT_VALUES,
    )
    return payments + rng.sample(payments, 200) + [payments[0]] * 1100


def _random_dossier(rng, dossier_id):
    def random_struct(*field_values):
        return tuple(map(rng.choice, field_values)) if rng.random() < 0.8 else None

    def random_array(make_element):
        size = rng.choice([None, 0, 1, 2, 3, 3, 1001, 1002, 2002])
        return None if size is None else [make_element() for _ in range(size)]

    return (
        dossier_id,
        rng.choice([None, 1]),
        random_struct(_FREE_TEXT_VALUES, _TIMESTAMP_STRINGS),
        random_array(lambda: rng.choice(_CAST_INPUTS)),
        random_array(
            lambda: random_struct(_NULLABLE_TIMESTAMPS, _FREE_TEXT_VALUES, _CENTS)
        ),
        random_array(
            lambda: random_struct(_FREE_TEXT_VALUES, _CAST_INPUTS, _CAST_INPUTS)
        ),
    )


def make_edge_case_tables(seed=11):
    rng = random.Random(seed)
    notice_account_ids = [None, _UNKNOWN_ACCOUNT, *[1] * 7, *range(2, 40)]
    approvals = [None, "TRUE", " false", "yes"]
    return {
        "pessoa": _random_batch_lines(rng, _PERSON_VALUES, 150, [1, 1, 2, 7]),
        "score1": _random_batch_lines(rng, _SCORE_VALUES, 400, [1, 2, 3, 7]),
        "pessoa_changes": _random_batch_lines(
            rng, {**_PERSON_VALUES, "id": ["1", "2", "3", "88"]}, 40, [2, 3]
        ),
        "city": list(enumerate(_random_lines(rng, _DICTIONARY_VALUES, 25))),
        "occupation": list(enumerate(_random_lines(rng, _DICTIONARY_VALUES, 20))),
        "lenders": [
            (1, " padded ", None),
            (2, None, "bank"),
            (3, "", "bank"),
            (4, "idle", "bank"),
        ],
        "accounts": _random_accounts(rng),
        "payments": _random_payments(rng),
        "notices": _random_rows(
            rng,
            40,
            notice_account_ids,
            _NULLABLE_TIMESTAMPS,
            _FREE_TEXT_VALUES,
            _FREE_TEXT_VALUES,
        ),
        "dossiers": [_random_dossier(rng, dossier_id) for dossier_id in range(25)],
        "applications": _random_rows(
            rng,
            300,
            _CAST_INPUTS[:5],
            _CAST_INPUTS,
            approvals,
            _TIMESTAMP_STRINGS,
            _FREE_TEXT_VALUES,
        ),
    }


def write_register(register_dir: Path, tables) -> Path:
    """Write each table's rows to Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            register_dir / f"{name}.parquet",
        )
    return register_dir
