"""The golden scenario: three hourly listing payloads and one holiday page, with the rows
they must give. All values are made up for the tests."""

import datetime as dt

PAYLOADS = [
    '{"status":{"timestamp":"2023-12-31T23:00:05.123Z"},"data":[{"id":1,"name":"Alpha","symbol":"ALP","tags":["x"],"last_updated":"2023-12-31T22:59:00.000Z","quote":{"USD":{"price":42000.5,"market_cap":820000000000.25,"last_updated":"2023-12-31T22:59:00.000Z"}}},{"id":2,"name":"Beta","symbol":"BET","quote":{"USD":{"price":1.2e-05,"market_cap":0,"last_updated":"2023-12-31T22:59:00.000Z"}}},{"id":3,"name":"Gamma","symbol":"GAM","quote":{"USD":{"price":null,"last_updated":"2023-12-31T22:58:00.000Z"}}}]}',
    '{"status":{"timestamp":"2024-01-01T00:00:05.000Z"},"data":[{"id":1,"name":"Alpha","symbol":"ALP","quote":{"USD":{"price":42100.0,"market_cap":830,"last_updated":"2024-01-01T00:00:00.000Z"}}},{"id":2,"name":"Beta Two","symbol":"BT2","quote":{"USD":{"price":0.5,"market_cap":50,"last_updated":"2024-01-01T00:00:00.000Z"}}},{"id":4,"name":"Delta","symbol":"DEL","quote":{}}]}',
    '{"status":{"timestamp":"2024-01-01T01:00:05.000Z"},"data":[{"id":1,"name":"Alpha","symbol":"ALP","quote":{"USD":{"price":42100.0,"market_cap":830,"last_updated":"2024-01-01T00:00:00.000Z"}}},{"id":2,"name":"Beta","symbol":"BET","quote":{"USD":{"price":0.75,"market_cap":75,"last_updated":"2024-01-01T00:59:00.000Z"}}},{"id":3,"name":"Gamma","symbol":"GAM","quote":{"THB":{"price":35.25,"market_cap":9,"last_updated":null}}}]}',
]

T1 = dt.datetime(2023, 12, 31, 23, 0, 5, 123000)
T2 = dt.datetime(2024, 1, 1, 0, 0, 5)
T3 = dt.datetime(2024, 1, 1, 1, 0, 5)
Q0 = dt.datetime(2023, 12, 31, 22, 58)
Q1 = dt.datetime(2023, 12, 31, 22, 59)
Q2 = dt.datetime(2024, 1, 1, 0, 0)
Q3 = dt.datetime(2024, 1, 1, 0, 59)

PRICE_ROWS = [
    (T1, 1, "Alpha", "ALP", "USD", "42000.5", "820000000000.25", Q1, Q1),
    (T1, 2, "Beta", "BET", "USD", "1.2e-05", "0", Q1, None),
    (T1, 3, "Gamma", "GAM", "USD", None, "N/A", Q0, None),
    (T2, 1, "Alpha", "ALP", "USD", "42100.0", "830", Q2, None),
    (T2, 2, "Beta Two", "BT2", "USD", "0.5", "50", Q2, None),
    (T3, 1, "Alpha", "ALP", "USD", "42100.0", "830", Q2, None),
    (T3, 2, "Beta", "BET", "USD", "0.75", "75", Q3, None),
    (T3, 3, "Gamma", "GAM", "THB", "35.25", "9", None, None),
]

HISTORY = [
    (1, "Alpha", "ALP", "USD", T1, None),
    (2, "Beta", "BET", "USD", T1, T2),
    (2, "Beta Two", "BT2", "USD", T2, T3),
    (2, "Beta", "BET", "USD", T3, None),
    (3, "Gamma", "GAM", "USD", T1, T3),
    (3, "Gamma", "GAM", "THB", T3, None),
]

PAGE = """<table><thead><tr><th>weekday</th><th>date</th><th>name</th></tr></thead>
<tbody>
<tr><td>Mon</td><td>1 มกราคม</td><td>New&nbsp;Year</td></tr>
<tr><td>Sat</td><td><b>13</b>&nbsp;เมษายน</td><td>Water &amp; Family Day</td></tr>
<TR class="x"><TD>Tue</TD><TD>31 ธันวาคม</TD><TD><a href="#">Year End</a></TD></TR>
</tbody></table>
<table><tbody><tr><td>Wed</td><td>1 พฤษภาคม</td><td>Second table, ignored</td></tr></tbody></table>"""

HOLIDAYS = [
    (dt.date(2024, 1, 1), "New Year"),
    (dt.date(2024, 4, 13), "Water & Family Day"),
    (dt.date(2024, 12, 31), "Year End"),
]

FACT = [
    (1, Q1, 2, "42000.5", "820000000000.25"),
    (1, Q2, 2, "42100.0", "830"),
    (1, Q2, 2, "42100.0", "830"),
    (2, Q1, 2, "1.2e-05", "0"),
    (4, Q1, 2, "1.2e-05", "0"),
    (3, Q2, 2, "0.5", "50"),
    (2, Q3, 2, "0.75", "75"),
    (4, Q3, 2, "0.75", "75"),
    (5, Q0, 2, None, "N/A"),
    (6, Q0, 2, None, "N/A"),
    (5, None, 1, "35.25", "9"),
    (6, None, 1, "35.25", "9"),
]
