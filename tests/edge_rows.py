"""Hand-written order and catalog rows with padding, NULLs, bad numbers and repeats."""

EDGE_SALES = [
    ("o1", "  Ann ", " Lamp ", "10.00", "2", "COMPLETED"),
    ("o1", "Ann", "Desk", "0.01", "1", "PENDING"),
    (None, "Ann", "Lamp", "n/a", "1", "COMPLETED"),
    ("o4", "Bo", "lamp", "5.00", "2.7", None),
    ("o5", "Bo", "Pen", "1.50", "2", "COMPLETED"),
    ("o6", None, None, "-4.00", "1", "REFUNDED"),
    ("o7", "Cy", "Lamp", "3.00", None, "COMPLETED"),
]
SALES_SCHEMA = "id string, customer_name string, product string, amount string, quantity string, status string"

EDGE_PRODUCTS = [
    ("Lamp", "Home", "Acme", 4.0),
    (" Desk", None, None, 9.0),
    ("Pen", "Office", "Inko", 0.5),
    ("Pen", "Office", "Quill", 0.6),
    (None, "Void", "Nobody", 0.0),
]
PRODUCTS_SCHEMA = "product string, category string, supplier string, unit_cost double"

EXPECTED_GOLD = {
    "Ann": (2, 20.01, 10.01),
    "Bo": (3, 16.0, 5.33),
    "Cy": (1, None, None),
    None: (1, -4.0, -4.0),
}
