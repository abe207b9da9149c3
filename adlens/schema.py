"""Declarative description of the ad event log and the rules that read it.

Everything that several jobs must agree on lives here once, as data: the
85-column layout of the typed log, the device identifier priority with its
prefixes, and the names of the report measures.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = "string", "int", "double"

# The 85 columns of the typed ad log, in the order the raw text carries them.
AD_LOG_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", _S), ("advertisersid", _I), ("adorderid", _I), ("adcreativeid", _I),
    ("adplatformproviderid", _I), ("sdkversion", _S), ("adplatformkey", _S), ("putinmodeltype", _I),
    ("requestmode", _I), ("adprice", _D), ("adppprice", _D), ("requestdate", _S), ("ip", _S),
    ("appid", _S), ("appname", _S), ("uuid", _S), ("device", _S), ("client", _I), ("osversion", _S),
    ("density", _S), ("pw", _I), ("ph", _I), ("long", _S), ("lat", _S), ("provincename", _S),
    ("cityname", _S), ("ispid", _I), ("ispname", _S), ("networkmannerid", _I),
    ("networkmannername", _S), ("iseffective", _I), ("isbilling", _I), ("adspacetype", _I),
    ("adspacetypename", _S), ("devicetype", _I), ("processnode", _I), ("apptype", _I),
    ("district", _S), ("paymode", _I), ("isbid", _I), ("bidprice", _D), ("winprice", _D),
    ("iswin", _I), ("cur", _S), ("rate", _D), ("cnywinprice", _D), ("imei", _S), ("mac", _S),
    ("idfa", _S), ("openudid", _S), ("androidid", _S), ("rtbprovince", _S), ("rtbcity", _S),
    ("rtbdistrict", _S), ("rtbstreet", _S), ("storeurl", _S), ("realip", _S), ("isqualityapp", _I),
    ("bidfloor", _D), ("aw", _I), ("ah", _I), ("imeimd5", _S), ("macmd5", _S), ("idfamd5", _S),
    ("openudidmd5", _S), ("androididmd5", _S), ("imeisha1", _S), ("macsha1", _S), ("idfasha1", _S),
    ("openudidsha1", _S), ("androididsha1", _S), ("uuidunknow", _S), ("userid", _S), ("iptype", _I),
    ("initbidprice", _D), ("adpayment", _D), ("agentrate", _D), ("lomarkrate", _D), ("adxrate", _D),
    ("title", _S), ("keywords", _S), ("tagid", _S), ("callbackdate", _S), ("channelid", _S),
    ("mediatype", _I),
]

AD_LOG_FIELD_COUNT = len(AD_LOG_COLUMNS)

_SPARK_TYPES = {_S: T.StringType(), _I: T.IntegerType(), _D: T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_COLUMNS]
)

NUMERIC_COLUMNS: list[tuple[str, str]] = [(n, k) for n, k in AD_LOG_COLUMNS if k != _S]

# Device identifier columns in priority order with the prefix each id carries:
# raw ids first, then their md5 forms, then their sha1 forms.
IDENTIFIER_PRIORITY: list[tuple[str, str]] = [
    ("imei", "IM:"), ("idfa", "ID:"), ("mac", "MC:"), ("androidid", "AD:"), ("openudid", "OU:"),
    ("imeimd5", "IMM:"), ("idfamd5", "IDM:"), ("macmd5", "MCM:"), ("androididmd5", "ADM:"),
    ("openudidmd5", "OUM:"),
    ("imeisha1", "IMS:"), ("idfasha1", "IDS:"), ("macsha1", "MCS:"), ("androididsha1", "ADS:"),
    ("openudidsha1", "OUS:"),
]

IDENTIFIER_COLUMNS = [c for c, _ in IDENTIFIER_PRIORITY]

# Report measure names, in report column order.
KPI_COUNTS = ["rawReq", "effReq", "adReq", "rtbReq", "winReq", "adShow", "adClick"]
KPI_MONEY = ["adCost", "adPayment"]
KPI_NAMES = KPI_COUNTS + KPI_MONEY

# The service area box, in degrees, bounds included.
BOX_LON = (73.0, 136.0)
BOX_LAT = (3.0, 54.0)
