"""Synthetic edge-case rows covering boundary values and deliberately malformed input."""

from __future__ import annotations

from math import inf, nan

from tests.builders import day, utc_timestamp, payload

HUB, TWIN, BARE, UNLISTED = -7, 2**62, 3, 999
HEADER = "forecast_date,weather_code_id,temp_max_f,temp_min_f,humidity_avg_pct,precipitation_prob_pct"

# Cargo IDs that cover collisions in the low six bits, and both negative and positive values.
CARGO_IDS = (-1, 63, 127, 2**40)

_MAX_TEMPERATURES = [
    40,
    40.01,
    50,
    50.01,
    60,
    60.01,
    *[75] * 7,
    None,
    71.25,
    71.35,
    -0.04,
    999.99,
    *[61] * 8,
]
_HUMIDITIES = [62.5, 63.5, 70, 70.01, 80.01, None, 0, 101]
_PRECIPITATION = [39.99, 40, 59.99, 60, 79.99, 80, None, 100]


def _forecast_history() -> list[tuple]:
    location_dates = [
        (location_id, day("2024-08-20", offset), offset)
        for location_id in (HUB, TWIN, BARE, UNLISTED)
        for offset in range(48)
        if (location_id, offset) not in ((TWIN, 9), (TWIN, 47), (HUB, 30), (HUB, 31))
    ]
    return [
        (
            -index,
            location_id,
            date,
            {5: None, 6: 9999}.get(offset % 17, -5),
            _MAX_TEMPERATURES[offset % len(_MAX_TEMPERATURES)],
            30 + offset % 5,
            _HUMIDITIES[(offset + location_id) % len(_HUMIDITIES)],
            _PRECIPITATION[offset % len(_PRECIPITATION)],
        )
        for index, (location_id, date, offset) in enumerate(location_dates)
    ]


def _payloads() -> list[dict]:
    def make_hub_payload(
        payload_id: int, start_date: str = "2024-10-20", **overrides
    ) -> dict:
        return payload(payload_id, start_date, **{"location_id": HUB, **overrides})

    first_hour_only = [70 if hour % 24 == 0 else nan for hour in range(48)]
    tied_timestamps = {"fetched": "2024-10-10T06:00", "landed": "2024-10-10T07:00"}
    return [
        make_hub_payload(1, "2024-11-02", zone="America/New_York"),
        make_hub_payload(
            2,
            "2024-10-04",
            zone="Australia/Sydney",
            code=[-32768.9, 32767.9, -0.5] + [1] * 4,
        ),
        make_hub_payload(
            3,
            "2024-10-10",
            high=[71.125, 71.135, 999.994, -999.994, 130.004, 130.006, -30],
            **tied_timestamps,
        ),
        make_hub_payload(
            4,
            "2024-10-10",
            humidity=[-0.004, -0.006, 100.004, 100.006, 0, 100, 50],
            **tied_timestamps,
        ),
        make_hub_payload(
            4,
            "2024-10-10",
            humidity=[-0.004, -0.006, 100.004, 100.006, 0, 100, 50],
            **tied_timestamps,
        ),
        make_hub_payload(
            5,
            "2024-10-11",
            fetched="2024-10-12T06:00",
            landed="2024-10-12T07:00:00.000001",
        ),
        make_hub_payload(
            6,
            "2024-10-09",
            fetched="2024-10-14T06:00:00.000001",
            landed="2024-12-20",
            high=20,
        ),
        make_hub_payload(
            7, "2024-10-12", fetched="2024-10-08", landed="2024-12-21", high=90
        ),
        make_hub_payload(8, steps=48, interval=3600, high=first_hour_only),
        make_hub_payload(
            9, "2024-10-22T23:00", steps=5, interval=43_200, high=[1, 2, 3, 4, 5]
        ),
        make_hub_payload(10, "2024-11-20T13:00", steps=3, interval=129_600),
        make_hub_payload(
            11,
            "1969-12-31T19:00",
            zone="America/New_York",
            fetched="2024-10-20",
            steps=2,
        ),
        make_hub_payload(
            12, steps=2, time_start=1_729_382_400, time_end=1_729_382_400 + 86_401
        ),
        make_hub_payload(13, high=[999.996, nan, inf, -inf, None, 1e300, 200], low=-40),
        make_hub_payload(14, code=[32768, -32769, nan, None, 1, 1, 1]),
        make_hub_payload(15, weather_code=None, temperature_2m_max=[]),
        make_hub_payload(16, low=[45] * 6),
        make_hub_payload(17, low=[45] * 8),
        make_hub_payload(18, interval_s=0),
        make_hub_payload(19, interval_s=-86_400),
        make_hub_payload(20, time_start=-(2**63), time_end=2**63 - 1),
        make_hub_payload(
            21, time_start=4_102_444_800 - 6 * 86_400, time_end=4_102_444_801
        ),
        make_hub_payload(22, time_start=None),
        {**make_hub_payload(23), "daily": None},
        {**make_hub_payload(24), "daily": {}},
        *(
            {**make_hub_payload(25 + index), "timezone": zone}
            for index, zone in enumerate(
                ("utc", "+02:00", "PST", "UTC ", "", None, "EST")
            )
        ),
        make_hub_payload(40, location_id=None),
        make_hub_payload(41, location_id=UNLISTED),
        make_hub_payload(42, location_id=UNLISTED, precip=nan),
        make_hub_payload(43, "2024-11-24", humidity=None),
    ]


def _csv_files() -> list[tuple]:
    valid_row = "2024-10-20,7,70.005,-0.005,55,0"
    forecast_csvs = [
        f"\N{BOM}{HEADER}\r\n\r\n{valid_row}\r\n2024-10-21,-32768,130.01,10,100.01,5\r\n",
        f'note,{HEADER},note,temp_max_f\n"a, ""b""", 2024-10-20 ,"8"," 1.5 ",2,3,4,,bad',
        f"\n\n{HEADER}\n2024-09-19,7,1,2,3,4\n2024-09-18,7,1,2,3,4",
        f"{HEADER}\n{valid_row}\n{valid_row}\n \n2024-10-22,7",
        f"{HEADER}\n2024-02-30,32768,999.995,999.994,1e2,.5\n2024-1-05,1.0,+1,1.,NaN,{'9' * 50}",
        f"{HEADER}\n0000-01-01,007,0.{'4' * 60},-0,\t1,5\r",
        f"{HEADER.upper()},\n{valid_row}",
        HEADER,
        "\N{BOM}",
        "",
        None,
    ]
    location_csvs = [
        f'location_id,city,latitude\n{BARE},"Low, Ford",1.000005\n77,Newtown,999.999995\nx,Lost,1',
        f"timezone,location_id\nUTC,{BARE}\n,{TWIN}\nUTC,{2**63}\nAsia/Tokyo,77\nUTC,",
        f"location_id,state,longitude\n{HUB}\n77,First,-1.000005\n77,Second,-1.000005",
        "city\nNo Id",
    ]
    saved_at = utc_timestamp("2024-10-20")
    return [
        *(
            (n, "forecast", "Hubton", "Mereland", saved_at, text)
            for n, text in enumerate(forecast_csvs)
        ),
        (20, "forecast", "hubton", "Mereland", saved_at, f"{HEADER}\n{valid_row}"),
        (21, "forecast", None, None, saved_at, f"{HEADER}\n{valid_row}"),
        *(
            (30 + n, "locations", None, None, saved_at, text)
            for n, text in enumerate(location_csvs)
        ),
    ]


def _with_line_ids(*rows: tuple) -> list[tuple]:
    return [(2**50 + index, *row) for index, row in enumerate(rows)]


def build_edge_case_rows() -> dict[str, list]:
    """Return edge-case rows by table name. One location has enough warehouses to be sharded."""
    names = ["Depot", "depot", "Depot ", None, "", "😀" * 255, "￮"]
    location_ids = [HUB] * 140 + [TWIN, TWIN, None, UNLISTED, 404]
    warehouses = [
        (-n, names[n % len(names)], None, location_id)
        for n, location_id in enumerate(location_ids)
    ]
    return {
        "locations": [
            (HUB, "Hubton", "Mereland", -0.5, -0.5, "UTC"),
            (TWIN, "Hubton", "Mereland", 0.5, 0.5, None),
            (BARE,),
        ],
        "weather_codes": [(-5, "Plain")],
        "cargo_types": [
            (CARGO_IDS[0], "Jam", 32, 40, 63, 60, "Orvane Food Board"),
            (CARGO_IDS[1], "Jam", None, 55, None, None, "Orvane Food Board"),
            (CARGO_IDS[2], "jam", 31, None, 0, 70, None),
            (CARGO_IDS[3],),
        ],
        "warehouses": warehouses,
        "warehouse_cargo": [
            *(
                (-n, cargo_id)
                for n in range(len(location_ids))
                for cargo_id in CARGO_IDS[n % 4 : n % 4 + 2]
            ),
            (0, 12_345),
            (12_345, 63),
        ],
        "daily_forecasts": _forecast_history(),
        "forecast_payloads": _payloads(),
        "csv_files": _csv_files(),
        "warehouse_feed": _with_line_ids(
            (-1, 0, "Depot", None, BARE),
            (-1, -1, "depot", None, HUB),
            (-1, 9, "😀" * 255, ' "a",\\b\r\n\rc\n ', None),
            (-2, None, None, "x" * 256, UNLISTED),
            (-2, None, "", "", None),
            (-3, -2, "Twice", None, HUB),
            (-3, -2, "Twice", None, TWIN),
        ),
        "cargo_feed": _with_line_ids(
            (-1, 63, "Jam", None, 45, None, 999.99, None),
            (-1, 64, " ", -999.99, 0, 0, 0, "r" * 100),
            (-2, 63, None, -1000, 1000, None, None, "r" * 101),
        ),
        "pair_feed": _with_line_ids(
            (-1, 0, 63),
            (-1, 0, 63),
            (-1, -1, 64),
            (-1, 9, 63),
            (-2, None, None),
            (-4, 0, 63),
            (-4, 0, 1),
        ),
        "code_feed": _with_line_ids(
            (-1, -5, "plain"),
            (-1, -5, "Plain"),
            (-5, 3, "New"),
            (-6, None, None),
            (-6, 4, "d" * 256),
        ),
    }
