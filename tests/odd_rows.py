"""Generate synthetic source tables with low-cardinality columns, so nulls, duplicates and ties are frequent."""

import math
import random
from datetime import timedelta, timezone

from tests.support import (
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    make_list_item,
    make_power_body,
    make_price_line,
    make_section_body,
    steel_body,
    time,
)

DAYS = (
    "2023-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-04-29",
    "2025-04-30",
    "2025-05-01",
    "2025-05-09",
)
EXTRACT_DAYS = ("2024-01-01", "2024-07-01", "2025-04-30")
TEXTS = ("Linz", "linz", " Linz ", "", "Łódź", "ALL")
# Start times just before the daylight saving time transitions and the year boundary.
BOUNDARY_START_TIMES = (
    time("2024-03-30 22:00"),
    time("2024-10-26 22:00"),
    time("2024-12-31 21:00"),
)
WORDS = (
    "Stahl",
    "ZÖLLE",
    "Zoelle",
    "Rohstoffe",
    "Bipolar",
    "gut",
    "leicht",
    "Knapp",
    "schlecht",
    "guter",
    "&amp;",
)
MALFORMED_LINES = (
    "",
    "Datum;von;Zeitzone;bis;Zeitzone;Preis",
    "27.10.2024;02:00",
    "31.03.2024;00:00;CET;01:00;CET;nan",
    "30.02.2025;01:00;CET;02:00;CET;1,00",
    "01.02.2025;24:00;CET;01:00;CET;1,00",
    "01.02.2025;01:00;CET;02:00;CET;",
    "01.02.2025;01:00;CET;02:00;CET;1,00;vorläufig",
    "24.04.2025;05:30;;;;1.234,5",
    '24.04.2025;06:00;"CET;07:00;CET;-0,00',
)


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, *choices):
        return None if self.random.random() < 0.08 else self.pick(*choices)

    def extracts(self, num_ids, *column_choices):
        return [
            (key, *(self.maybe(*choices) for choices in column_choices), extract_day)
            for extract_day in EXTRACT_DAYS
            for key in self.random.sample(range(1, num_ids + 1), num_ids * 2 // 3)
        ]

    def records(self, num_rows, *column_choices):
        row_ids = self.random.sample(range(-5, 5_000_000), num_rows)
        return [
            (row_id, *(self.maybe(*choices) for choices in column_choices))
            for row_id in row_ids
        ]

    def moment(self):
        offset = timedelta(
            hours=self.random.randrange(22), seconds=self.pick(0, 0, 0, 30, 1800)
        )
        return self.pick(*BOUNDARY_START_TIMES) + offset

    def reports(self):
        measures = self.records(
            400,
            (0.0, 12.345, 7.5),
            (0.0, 0.25),
            range(1, 9),
            (0, 69, 70, 85, 101),
            (0.0, 910.5),
        )
        return [
            (row_id, self.pick(1, 1, 2, 3, 9), self.moment(), *values)
            for row_id, *values in measures
        ]

    def stock_entries(self):
        stock_levels = self.records(80, ("-1.5", "10", "99.9999"), ("10", "100"), DAYS)
        return [
            (row_id, self.random.randrange(3, 12), *values)
            for row_id, *values in stock_levels
        ]

    def price_history(self):
        def sample_seasonal_price(hour):
            return 8 + 3 * math.sin(hour * math.pi / 12) + self.random.gauss(0, 1)

        markets = {
            1: (
                time("2025-04-05"),
                [sample_seasonal_price(hour) for hour in range(520)],
            ),
            2: (time("2024-10-20"), [4.1] * 380),
            3: (
                BOUNDARY_START_TIMES[0],
                [self.pick(0.1, 0.2, 0.3, 0.45, 0.6, -0.2) for _ in range(9)],
            ),
            -4: (BOUNDARY_START_TIMES[2], [5.0]),
        }
        lines = [(self.pick(1, 3), line) for line in MALFORMED_LINES] + [(5, "")]
        for market, (start, prices) in markets.items():
            for hour, price in enumerate(prices):
                num_copies = self.pick(0, 2, *[1] * 30) if hour else 1
                lines += [
                    (market, make_price_line(start + timedelta(hours=hour), price))
                ] * num_copies
        return [
            (row_id, *line) for (row_id,), line in zip(self.records(len(lines)), lines)
        ]

    def sentence(self):
        return " ".join(self.pick(*WORDS) for _ in range(self.random.randrange(4)))

    def power(self):
        start = self.pick(*BOUNDARY_START_TIMES).replace(tzinfo=timezone.utc)
        tz = timezone(timedelta(hours=self.pick(0, 1, 2, -5)))
        timestamps = [
            (start + timedelta(minutes=15 * step)).astimezone(tz).isoformat()
            for step in range(28)
        ]
        return make_power_body(
            *(
                (self.maybe(*timestamps), self.maybe(4.1, 4.105, 4.11, -0.004, 3, "7"))
                for _ in range(12)
            )
        )

    def steel(self):
        return steel_body(
            self.pick(
                "[]",
                '[{"value":}]',
                *(f'[{{"value": {n}}}]' for n in (0, 801, 802.5, 790)),
            )
        )

    def section(self):
        dates = (
            "Linz, 31. März 2024",
            "27. Oktober 2024",
            "1.  Januar 2025",
            "30. Februar 2025",
            "gestern",
        )
        items = [
            make_list_item(
                f"l{self.random.randrange(12)}",
                self.sentence(),
                f"{self.pick(*dates)} | {self.sentence()}",
            )
            for _ in range(self.random.randrange(4))
        ]
        return make_section_body(
            *items, self.pick("", "", "", "<li><p>ohne Titel</p></li>")
        )

    def feed(self):
        timestamps = (
            "Sun, 31 Mar 2024 01:00:00 GMT",
            "Tue, 31 Dec 2024 18:30:00 -0500",
            "Sun, 27 Oct 2024 02:30:00 +0200",
        )
        link = f"l{self.random.randrange(12)}"
        return make_feed_body(
            *(
                make_feed_item(
                    link,
                    self.maybe(self.sentence()),
                    self.sentence(),
                    self.maybe(*timestamps),
                )
                for _ in range(2)
            )
        )

    def fetches(self):
        body_generators = {
            "power_price": self.power,
            "steel_price": self.steel,
            "news_section": self.section,
        }
        body_generators["news_feed"] = self.feed
        rows = []
        for fetch_id, status, market in self.records(
            160, (200, 200, 200, 200, 503), (1, 2, 3, 6)
        ):
            kind = self.pick(*body_generators)
            rows.append(
                make_fetch_row(
                    fetch_id,
                    kind,
                    self.maybe(body_generators[kind]()),
                    self.moment(),
                    status,
                    market,
                )
            )
        return rows

    def forecasts(self):
        rows = self.records(200, (4.0, -0.5, 12.25))
        return [
            (row_id, self.pick(1, 2, 7), f"{self.moment():%Y-%m-%d:%H-00}", value)
            for row_id, value in rows
        ]

    def tables(self):
        ids = range(1, 9)
        amounts = ("10.00", "-5.50", "20.00", "0.00")
        purchases = [
            (
                self.pick(*ids),
                self.maybe(1, 2),
                self.maybe(5, 40),
                self.pick(*DAYS),
                self.maybe(*DAYS),
            )
            for _ in range(40)
        ]
        return {
            "plant_customers": self.extracts(
                6, TEXTS, TEXTS[:1], ("01067",), TEXTS[:2], TEXTS
            ),
            "machines": self.extracts(
                6, TEXTS[:2], TEXTS[:1], (100.5, 2500.0), (0.0, 12.345, 15.0)
            ),
            "materials": self.extracts(6, TEXTS, ("t",)),
            "products": self.extracts(6, TEXTS[:1], TEXTS, amounts),
            "product_materials": self.extracts(
                30, ids, ids, ("0.0000", "0.0700", "1.3333")
            ),
            "production_orders": self.reports(),
            "customer_orders": self.records(90, range(40), ids, DAYS, amounts, DAYS),
            "order_positions": self.records(
                300, range(150), ids, (0, -3, 7, 100), amounts, range(45)
            ),
            "purchase_orders": purchases + purchases[:10],
            "stock_entries": self.stock_entries(),
            "price_history": self.price_history(),
            "web_fetches": self.fetches(),
            "price_forecasts": self.forecasts(),
        }
