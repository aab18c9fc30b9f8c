"""All-string schemas of the four EDI document types, for ``from_xml``.

Every leaf is text so codes keep their leading zeros; repeating sections are
arrays (a name ending in ``*``).  Only the fields the jobs read, plus the
sections they count, are declared; other elements are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import types as T


def build(spec: dict) -> T.StructType:
    fields = []
    for key, sub in spec.items():
        name, many = (key[:-1], True) if key.endswith("*") else (key, False)
        t = T.StringType() if sub is None else build(sub)
        fields.append(T.StructField(name, T.ArrayType(t) if many else t, True))
    return T.StructType(fields)


def leaves(*names: str) -> dict:
    return {n: None for n in names}


ADDRESS = leaves("AddressTypeCode", "LocationCodeQualifier", "AddressLocationNumber", "AddressName", "Address1",
                 "City", "State", "PostalCode", "Country")
DATES = leaves("DateTimeQualifier", "Date")
REFERENCES = leaves("ReferenceQual", "ReferenceID", "Description", "Date")
NOTES = leaves("NoteCode", "Note")

ORDER = {
    "Header": {
        "OrderHeader": leaves("TradingPartnerId", "PurchaseOrderNumber", "TsetPurposeCode", "PrimaryPOTypeCode",
                              "PurchaseOrderDate", "Vendor", "Department", "Division"),
        "PaymentTerms": leaves("TermsType", "TermsNetDueDays"),
        "Dates*": DATES,
        "Address*": ADDRESS,
        "FOBRelatedInstruction": leaves("FOBPayCode"),
        "CarrierInformation": leaves("CarrierAlphaCode", "CarrierRouting"),
        "References*": REFERENCES,
        "Notes*": NOTES,
    },
    "LineItem*": {
        "OrderLine": leaves("LineSequenceNumber", "BuyerPartNumber", "VendorPartNumber", "GTIN", "UPCCaseCode",
                            "ConsumerPackageCode", "OrderQty", "OrderQtyUOM", "PurchasePrice"),
        "ChargesAllowances*": leaves("AllowChrgIndicator", "AllowChrgAmt", "AllowChrgPercent", "AllowChrgRate"),
        "Dates*": DATES,
        "ProductOrItemDescription*": leaves("ProductCharacteristicCode", "ProductDescription"),
    },
    "Summary": leaves("TotalAmount", "TotalLineItemNumber"),
}

RECEIPT_LINE = {
    "ItemDetail": leaves("VendorPartNumber", "ShipQty", "ShipQtyUOM", "WarehouseLotID"),
    "References*": REFERENCES,
}
RECEIPT = {
    "Header": {
        "HeaderDetail": leaves("TradingPartnerId", "ShipmentIdentification", "ReceiptDate"),
        "Dates*": DATES,
        "Address*": ADDRESS,
        "References*": REFERENCES,
        "Notes*": NOTES,
    },
    "OrderLevel*": {
        "LineItem*": RECEIPT_LINE,
        "OrderPack*": {"LineItem*": RECEIPT_LINE},
    },
    "Summary": leaves("TotalLineItemNumber"),
}

SHIPMENT = {
    "Header": {
        "ShipmentHeader": leaves("TradingPartnerId", "ShipmentIdentification", "ShipDate", "TsetPurposeCode",
                                 "ShipNoticeDate", "BillOfLadingNumber"),
        "Dates*": DATES,
        "References*": REFERENCES,
        "Notes*": NOTES,
        "Address*": ADDRESS,
        "CarrierInformation": leaves("CarrierAlphaCode", "CarrierTransMethodCode"),
        "QuantityTotals": leaves("Quantity", "Weight", "WeightUOM"),
    },
    "OrderLevel*": {
        "OrderHeader": leaves("DepositorOrderNumber", "PurchaseOrderNumber"),
        "PackLevel*": {
            "Pack": leaves("PackLevelType", "ShippingSerialID"),
            "ItemLevel*": {
                "ShipmentLine*": {
                    **leaves("LineSequenceNumber", "VendorPartNumber", "OrderQty", "OrderQtyUOM", "ItemStatusCode",
                             "ShipQty", "ShipQtyUOM"),
                    "ProductID*": leaves("PartNumberQual", "PartNumber"),
                },
                "PhysicalDetails*": leaves("WeightQualifier", "PackWeight", "PackWeightUOM"),
                "References*": REFERENCES,
            },
        },
    },
}

ADJUSTMENT = {
    "Header": {
        "HeaderOrder": leaves("TradingPartnerId", "DocumentId", "Date"),
        "Address*": ADDRESS,
    },
    "LineItem*": {
        "ItemDetail": leaves("VendorPartNumber", "AdjReasonCode", "QtyAdjusted", "QtyAdjustedUOM"),
        "ProductOrItemDescription*": leaves("ProductDescription"),
        "References*": REFERENCES,
    },
    "Summary": leaves("TotalLineItemNumber"),
}

# Document type -> (expected root element, schema spec)
DOC_TYPES: dict[str, tuple[str, dict]] = {
    "850": ("Order", ORDER),
    "944": ("WarehouseTransferReceiptAdvice", RECEIPT),
    "945": ("Shipment", SHIPMENT),
    "947": ("WarehouseInventoryAdjustmentAdvice", ADJUSTMENT),
}

ROOTS = {t: root for t, (root, _) in DOC_TYPES.items()}
CORRUPT = "_corrupt_record"


def schema_for(doc_type: str) -> T.StructType:
    s = build(DOC_TYPES[doc_type][1])
    return T.StructType(s.fields + [T.StructField(CORRUPT, T.StringType(), True)])
