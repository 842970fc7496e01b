"""Synthetic CSV lines for product extracts. The malformed lines are intentionally invalid."""

from tillmark.sources.schemas import PRODUCT

HEADER = ",".join(PRODUCT.columns)

# Maps each line to its expected product name.
WELL_FORMED = {
    "1,P,plain,Tools,1.50,1,2022-01-01 10:00:00.000": "plain",
    '2,P,"a, ""quoted"" name",Tools,-3,TRUE,2022-01-01 10:00:00.000': 'a, "quoted" name',
    '"3",P,  padded\t,Tools,"0.5",false,': "  padded\t",
    '4,,"",,,,': None,
    "5,P,名前 😀 back\\slash \x1f #,Tools,1.50,0,": "名前 😀 back\\slash \x1f #",
    f"6,P,{'long ' * 20_000},Tools,1.50,0,": "long " * 20_000,
}

# Maps each line to its expected quarantine reason.
MALFORMED = {
    "7,P,short,Tools,1.50,1": "wrong number of fields",
    "8,P,long,Tools,1.50,1,,": "wrong number of fields",
    "9,P,x,Tools,cheap,1,": "bad unit_price",
    "10,P,x,Tools,1.50,1,2022-02-30 10:00:00.000": "bad source_updated_at",
    "99999999999999999999,P,x,Tools,1.50,1,": "bad product_id",
    "#11,P,x,Tools,1.50,1,": "bad product_id",
    HEADER: "bad product_id",
}


def write_extract(path, lines, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in (HEADER, *lines)).encode())
