"""Codes, thresholds and labels of the payment audit domain."""

# Codes accepted in events and master data.
CURRENCIES = ("CLP", "USD", "EUR", "GBP", "BRL")
STATES = ("PENDING", "APPROVED", "REJECTED", "REVERSED")
KYC_STATUSES = ("VERIFIED", "PENDING", "BLOCKED")
ACCOUNT_TYPES = ("corriente", "vista", "ahorro")

# Defaults for fields omitted from a new client or account request.
DEFAULT_KYC_STATUS = "PENDING"
DEFAULT_ACCOUNT_TYPE = "corriente"
DEFAULT_BALANCE = 0

# States that make up the fraud model's positive class.
SUSPICIOUS_STATES = ("REJECTED", "REVERSED")

# Minimum amounts at which a transaction is reported to the regulator, regardless of currency.
REPORTING_THRESHOLD = 10_000_000
HIGH_REJECTION_THRESHOLD = 1_000_000

# Alert types, from highest to lowest priority.
ALERT_OVER_THRESHOLD = "UMBRAL_CMF"
ALERT_BLOCKED_CLIENT = "CLIENTE_BLOQUEADO"
ALERT_HIGH_REJECTION = "RECHAZO_ALTO_MONTO"

# Minimum score and dashboard label of each risk band.
RISK_BANDS = (
    (0.9, "90-100% (Crítico)"),
    (0.7, "70-90%  (Alto)"),
    (0.5, "50-70%  (Medio)"),
    (0.0, "0-50%   (Bajo)"),
)

# Scores above DECISION_SCORE are flagged; unflagged scores above NEAR_MISS_SCORE are near misses.
DECISION_SCORE = 0.5
NEAR_MISS_SCORE = 0.3

# Column name keywords that indicate personal or financial data. The first match is reported as the reason.
SENSITIVE_WORDS = (
    "nombre",
    "rut",
    "email",
    "correo",
    "telefono",
    "direccion",
    "cuenta",
    "cuenta_id",
    "cliente_id",
    "monto",
    "saldo",
    "password",
    "contrasena",
    "token",
    "kyc",
    "dni",
    "pasaporte",
)

# Column name keywords that indicate a direct personal identifier.
PERSONAL_WORDS = ("nombre", "rut", "email", "telefono", "direccion")

# Database schemas that hold no business data.
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")

# The regulator and laws cited in monthly reports.
REGULATIONS = ("CMF Chile", "Ley 19.913", "Ley 19.628", "Ley 21.719")
