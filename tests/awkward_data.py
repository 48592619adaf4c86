"""A small synthetic test dataset consisting mostly of edge cases."""

import datetime as dt
import json
import random

from tailrace.series import MEASURES
from tests.support import NOON, days_ago, minutes_after_noon, record

DAM_IDS = [
    "203042",
    "203042 ",
    "0203042",
    "",
    " ",
    "a",
    "A",
    "é",
    "￮",
    "𝄞",
    "o'k",
    "%s/{x}",
]
NAMES = ["Plain", 'Quo"te\\', "Line\nbreak\r", "Såtë 𝄞", "", "pad "]
# Covers both sides of every cutoff, future dates, and a contiguous range of recent days.
AGES_IN_DAYS = [
    -900,
    -1,
    364,
    365,
    366,
    1824,
    1825,
    1826,
    7299,
    7300,
    7301,
    7345,
    7346,
    9000,
    *range(40),
]
MEASURE_VALUES = [
    None,
    None,
    0,
    0,
    29.9999,
    30,
    30,
    12.5,
    55,
    110,
    110.0001,
    -9999,
    1234567.8901,
]
INVALID_DATES = [
    None,
    "",
    "n/a",
    "2024-02-30",
    "0000-01-01",
    "15/11/2024",
    " 2024-11-15",
    "2024-1-5",
]
EDGE_CASE_OBJECT_KEYS = [
    "",
    "/",
    "a",
    "a/b",
    "a/b/",
    "../up.json",
    "/root.json",
    "x//y.json",
    "_a/.b",
]
EDGE_CASE_OBJECT_KEYS += ["c:d.txt", "%unsafe/a.json", "a%20b.json", "a b.json"]
EDGE_CASE_OBJECT_KEYS += ["n" * 400, "new\nline.json", "z.gz", ".."]
# Deliberately malformed or meaningless payloads.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[ ]\n",
    "null",
    "false",
    "true",
    "0",
    "0.0",
    '""',
    '"x"',
    "7",
]
EDGE_CASE_PAYLOADS += [
    "[1] [2]",
    '{"dams": []} x',
    '{"dams": []}]',
    "{'dams': []}",
    '[{"dams": [',
    "<html>",
]
EDGE_CASE_PAYLOADS += ["[{},]", '{"a": NaN}', "[-Infinity]"]
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    5,
    "x",
    "",
    " 1",
    "1,5",
    "NaN",
    "+1",
    "01",
    [],
    {},
    [None],
    1e14,
    "1e2",
]

TRIGGER_EVENT = {
    "source": "lambda_trigger",
    "detail-type": "SecretUpdated",
    "detail": {"message": "é\n"},
}
JOB_SUCCESS_EVENT = {
    "source": "aws.glue",
    "detail-type": "Glue Job State Change",
    "detail": {"state": "SUCCEEDED", "jobName": "latest_dam_data_etl"},
}


class EdgeCaseGenerator(random.Random):
    """Generates random rows and JSON documents from the values above."""

    def some(self, items, fraction):
        return [item for item in items if self.random() < fraction]

    def with_copies(self, rows):
        return rows + self.some(rows, 0.2)

    def measures(self):
        return self.choices(MEASURE_VALUES, k=len(MEASURES))

    def day_text(self):
        suffix = self.choice(["", "", "T23:59:59-11:00", " noon"])
        dates = [*map(days_ago, AGES_IN_DAYS[:20]), dt.date.min, dt.date.max]
        return self.choice(dates).isoformat() + suffix

    def spoil(self, value, rate):
        """Recursively drop fields or substitute edge-case values with probability ``rate``."""
        if self.random() < rate:
            return self.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, dict):
            return {
                k: self.spoil(v, rate)
                for k, v in value.items()
                if self.random() >= rate
            }
        return (
            [self.spoil(item, rate) for item in value]
            if isinstance(value, list)
            else value
        )

    def reading(self):
        values = self.choices(
            [*MEASURE_VALUES, "12.50", "-0.00005", 1.00005, 2.5e-05], k=len(MEASURES)
        )
        return {
            "date": self.day_text(),
            **dict(zip(MEASURES, values, strict=True)),
            "Date": 1,
        }

    def response(self, corruption_rate=0.0):
        entries = [
            {
                "dam_id": self.choice(DAM_IDS),
                "dam_name": self.choice(NAMES),
                "resources": [self.reading() for _ in range(self.randrange(4))],
            }
            for _ in range(self.randrange(3))
        ]
        return self.spoil({"dams": entries}, corruption_rate)

    def file_content(self):
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_PAYLOADS)
        corruption_rate = self.choice([0, 0, 0.02, 0.15])
        responses = [
            self.response(corruption_rate) for _ in range(self.randrange(1, 4))
        ]
        indent = self.choice([None, 1])
        return json.dumps(responses, indent=indent, ensure_ascii=self.random() < 0.5)

    def body(self, run_id):
        if self.random() < 0.25:
            return self.choice(
                EDGE_CASE_PAYLOADS if run_id == 5 else EDGE_CASE_PAYLOADS[:7]
            )
        return json.dumps(self.response(0.1 if run_id == 9 else 0))

    def envelope(self):
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_PAYLOADS)
        string_detail_event = {
            **JOB_SUCCESS_EVENT,
            "detail": json.dumps(JOB_SUCCESS_EVENT["detail"]),
        }
        event = self.choice(
            [
                TRIGGER_EVENT,
                TRIGGER_EVENT,
                JOB_SUCCESS_EVENT,
                JOB_SUCCESS_EVENT,
                string_detail_event,
                [TRIGGER_EVENT],
            ]
        )
        return json.dumps(self.spoil(event, 0.06))

    def averages(self):
        return self.choices([None, 0.0, 30.0, -2.5, 1e-7], k=12)


def generate_edge_case_tables(seed):
    rng = EdgeCaseGenerator(seed)
    id_pool = [None, "unregistered", *DAM_IDS]
    name_pool = [None, *NAMES]
    run_ids = [2, 3, 5, 8, 9, 20, 21]
    keys = [*EDGE_CASE_OBJECT_KEYS, *(f"in/{i}.json" for i in range(90))]
    monthly_ages = [age for age in range(45, 1500, 29) if age not in AGES_IN_DAYS]
    history = [
        (dam_id, days_ago(age), *rng.measures())
        for dam_id in [*DAM_IDS[:-2], "unregistered"]
        for age in rng.some([*AGES_IN_DAYS, *monthly_ages], 0.8)
    ]
    history += [("long gone", days_ago(9000), 1, 2, 3, 4), ("blank", days_ago(3))]
    history += [("a", dt.date.min, 1, 2, 3, 4), ("a", dt.date.max, 1, 2, 3, 4)]
    records = [
        None,
        {"s3": None},
        record(None),
        record(keys[20], "other"),
        record("gone.json"),
    ]
    records += map(record, keys)
    return {
        "dams": rng.with_copies(
            [
                (
                    dam_id,
                    rng.choice(name_pool),
                    rng.choice([None, "North", "north", "North "]),
                )
                + (rng.choice(MEASURE_VALUES), -33.000001, None, rng.choice(name_pool))
                for dam_id in [None, None, *DAM_IDS, *DAM_IDS[:3]]
            ]
        ),
        "collection_runs": [(run_id, minutes_after_noon(run_id)) for run_id in run_ids],
        "api_replies": rng.with_copies(
            [
                (run_id, dam_id, attempt, minutes_after_noon(rng.randrange(-20, 20)))
                + (
                    rng.choice([200] * 8 + [None, 204, 408, 422, 429, 500]),
                    rng.body(run_id),
                )
                for run_id in [*run_ids[:3], *run_ids[4:], 99]
                for dam_id in id_pool[1:]
                for attempt in rng.some(range(5), 0.8)
            ]
        ),
        "landing_objects": [
            (key, "landing", NOON + dt.timedelta(microseconds=rng.randrange(9)))
            + (rng.file_content(),)
            for key in keys
        ],
        "file_events": rng.with_copies(
            [(0, NOON, None)]
            + [
                (
                    event_id,
                    minutes_after_noon(rng.randrange(8, 13)),
                    rng.choices(records, k=event_id % 4),
                )
                for event_id in range(1, 80)
            ]
        ),
        "bus_events": rng.with_copies(
            [
                (n, minutes_after_noon(rng.randrange(60) ** 2 // 4), rng.envelope())
                for n in range(200)
            ]
        ),
        "staged_readings": [
            (reading_id, rng.choice([1, 2, 4, 7, 8, 9, *range(20, 40)]))
            + (
                minutes_after_noon(-720 * rng.randrange(88, 95)),
                rng.choice(id_pool),
                rng.choice(name_pool),
            )
            + (rng.day_text() if rng.random() < 0.85 else rng.choice(INVALID_DATES),)
            + tuple(rng.choice([rng.measures(), [None] * 4, [1, 30, None, 0]]))
            for reading_id in rng.sample(range(-500, 10**7), 900)
        ]
        + [(-501, 5, NOON)],
        "dam_resources": history,
        "latest_data": rng.with_copies(
            [(dam_id, "Stored", *rest) for dam_id, *rest in rng.sample(history, 8)]
            + [
                (rng.choice(id_pool), rng.choice(name_pool))
                + (
                    rng.choice([None, days_ago(-900), days_ago(1), days_ago(44)]),
                    *rng.measures(),
                )
                for _ in range(40)
            ]
        ),
        "specific_dam_analysis": [
            (dam_id, days_ago(age), *rng.averages())
            for dam_id in [*DAM_IDS, "retired"]
            for age in rng.some([-3, 0, 1, 15, 400], 0.7)
        ],
        "overall_dam_analysis": [
            (days_ago(age), *rng.averages()) for age in (0, 1, 3000)
        ],
    }
