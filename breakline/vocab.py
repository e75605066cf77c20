"""Labels and names that the exports use and the reports depend on.

The exports are written in Chinese.  These values must match the exported
text exactly, so they are kept here, together and unchanged.
"""

# Province value meaning "other": a catch-all left out of every summary.
OTHER_PROVINCE = "其他"

# Values of the yes/no columns (bagged, repacked): "yes" and "no".
YES = "是"
NO = "否"

# A damaged parcel whose "bagged" value is "no" is a loose parcel.
LOOSE = NO

# Label written in place of missing descriptive values ("missing information").
MISSING_LABEL = "缺失信息"

# Text form of a missing value as it arrives from spreadsheet exports.
NAN_TEXT = "NaN"

# The four descriptive damage columns whose missing values are labelled.
LABEL_COLUMNS = ["severity", "bagged", "product_type", "repacked"]

# File-name markers that choose an export's raw table, in priority order:
# "unloaded" -> volume, "damaged" -> damage, "ccr" -> complaints.
# Matching is a case-sensitive substring test and the first match wins.
FILE_ROUTES = [("下车", "volume"), ("破损", "damage"), ("ccr", "ccr")]

# File formats the ingest accepts.
INGEST_FORMATS = ["xlsx", "csv", "parquet"]

# Export header names and the column names this library uses for them.
HEADER_TO_COLUMN = {
    "日期": "biz_date",
    "省区名称": "province",
    "中心编码": "center_code",
    "中心名称": "center",
    "上报中心名称": "report_center",
    "目的中心名称": "dest_center",
    "破损程度": "severity",
    "是否装包": "bagged",
    "产品类型": "product_type",
    "是否换包装": "repacked",
    "运单号": "waybill_no",
    "备注": "remark",
    "上报时间": "reported_at",
    "下车票数": "volume",
    "工单号": "ccr_id",
    "工单类型": "ccr_type",
    "渠道": "channel",
    "内容": "content",
    "创建时间": "created_at",
}

# Shortened header that some damage exports use for the reporting center.
HEADER_ALIASES = {"上报中心": "report_center"}

# Maximum rows a single worksheet can hold.
SHEET_MAX_ROWS = 1_048_576
