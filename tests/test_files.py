"""Feed files decoded from their bytes. All files here are made up for the tests."""

import datetime as dt
import io
import zipfile

from fraudmart.sources import files as FO

AT = dt.datetime(2024, 3, 22, 9)
OBJECTS = "file_path string, file_name string, modified_at timestamp_ntz, content binary"
HEAD = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _stored(spark, tmp_path, files):
    rows = [(f"{i}/{name}", name, AT + dt.timedelta(hours=i), content) for i, (name, content) in enumerate(files)]
    return FO.stored_files(spark.createDataFrame(rows, OBJECTS), str(tmp_path))


def test_text_files_read_the_same_in_every_form(spark, tmp_path):
    row = '1;2024-03-22 10:00:00;5,50;"7;8";PAY "X";;"say ""hi"""'
    plain = f"{HEAD}\n{row}\n".encode()
    names, values = HEAD.split(";"), ["2", "2024-03-22 10:00:00", "5,50", '"7;8"', 'PAY "X"', "", '"say ""hi"""']
    turned = f"{';'.join(names[::-1])}\r\n{';'.join(values[::-1])}".encode()
    files = _stored(spark, tmp_path, [
        ("transactions_22032024.txt", plain),
        ("transactions_22032024.txt", b"\xef\xbb\xbf" + turned),
        ("transactions_22032024.txt", plain.replace(b"5,50", b"9,99") + b"3;2024-03-32 10:00:00;1;;;;\n;2024-03-22 10:00:00;1;;;;\n4;2024-03-22 11:00:00;1;;;;\n"),
        ("transactions_22032024.txt", plain.replace(b"terminal", b"Terminal")),
        ("transactions_22032024.txt", b""),
        ("transactions_31022024.txt", plain), ("transactions.txt", plain), ("transactions_22032024.xlsx", plain),
    ])
    found = {r.trans_id: tuple(r)[4:] for r in FO.kept_transactions(files).collect()}
    same = ("7;8", 'PAY "X"', None, 'say "hi"')
    assert {k: v[:4] for k, v in found.items()} == {"1": same, "2": same, "4": (None,) * 4}
    assert str(found["1"][4]) == str(found["2"][4]) == "5.50"
    reasons = [r.reason for r in files.orderBy("modified_at").collect()]
    assert reasons == [None, None, None, "bad_header", "empty", "bad_date", "bad_name", "unknown_category"]
