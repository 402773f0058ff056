"""The desk's fixed taxonomy: tracker labels, checkbox flags, topics and news categories."""

# The tracker's checkbox flags, as {group label: {sheet heading: table column}}, in flag order.
TICK_GROUPS = {
    "Technology": {
        "Private 5G": "private_5g",
        "Private LTE": "private_lte",
        "CBRS": "cbrs",
        "MulteFire": "multefire",
        "Network Slicing": "network_slicing",
        "Fixed Wireless Access (FWA)": "fwa",
    },
    "Use cases": {
        "IoT": "iot",
        "Enterprise workforce": "enterprise_workforce",
    },
    "Additional technologies": {
        "Edge computing": "edge_computing",
        "Slice": "slice_tech",
        "AI": "ai",
        "Other": "other_tech",
    },
}

# The 18 fields that a description may mention, as {sheet heading: table column}, in label order.
LABEL_COLUMNS = {
    "Organization": "organization",
    "Type": "org_type",
    "Activity": "activity",
    "Industry": "industry",
    "Country": "country",
    "Region": "world_region",
    "Telecoms operator": "telecoms_operator",
    "Alternative service provider": "alt_service_provider",
    "Vendor": "vendor",
    "Other partners": "other_partners",
    "Other partner type": "other_partner_type",
    "Technology": "technology",
    "Use cases": "use_cases",
    "Additional technologies": "additional_technologies",
    "Main network type": "main_network_type",
    "Deal structure": "deal_structure",
    "Value (US$m)": "value_usd_m",
    "Date": "deal_date",
}

DESCRIPTION_HEADING = "Description"

TICK_COLUMNS = {
    heading: column
    for group in TICK_GROUPS.values()
    for heading, column in group.items()
}
FLAG_HEADINGS = tuple(TICK_COLUMNS)
LABELS = tuple(LABEL_COLUMNS)
FREE_TEXT_LABELS = tuple(label for label in LABELS if label not in TICK_GROUPS)
FLAG_GROUP_COLUMNS = tuple(LABEL_COLUMNS[group] for group in TICK_GROUPS)
HEADING_TO_COLUMN = {
    DESCRIPTION_HEADING: "description",
    **LABEL_COLUMNS,
    **TICK_COLUMNS,
}

# The core topics, as {phrase in a model's answer: topic name}. The first matching phrase takes precedence.
PHRASE_TO_TOPIC = {
    "private network": "LTE/5G private networks",
    "fixed wireless": "fixed wireless access",
    "network slicing": "network slicing",
}
TOPICS = tuple(PHRASE_TO_TOPIC.values())

# The news event categories that the desk tracks.
NEWS_CATEGORIES = (
    "Investment or merger/acquisition",
    "Network rollout",
    "Alliance/Sales partnership",
    "Product/service launch",
    "Spectrum access",
    "Test/Trials",
    "R&D",
    "Contract win",
    "Certification or technology integration",
)

# Default keywords for each technology tag, for callers without their own rule table.
TECHNOLOGY_KEYWORDS = {
    "IoT": (
        "IoT",
        "Internet of Things",
        "sensor",
        "sensors",
        "smart device",
        "connected device",
    ),
    "edge computing": ("edge computing", "edge AI", "edge analytics"),
    "network slicing": ("network slicing", "network slice"),
    "AR": ("AR", "augmented reality"),
    "VR": ("VR", "virtual reality"),
    "robots/drones": (
        "robot",
        "robots",
        "robotics",
        "drone",
        "drones",
        "autonomous vehicle",
        "autonomous machines",
    ),
    "AI/ML": (
        "AI",
        "artificial intelligence",
        "machine learning",
        "ML",
        "deep learning",
        "neural network",
    ),
}

# Maps flag columns to their equivalent technology tags.
FLAG_TO_TECHNOLOGY = {
    "iot": "IoT",
    "edge_computing": "edge computing",
    "network_slicing": "network slicing",
    "ai": "AI/ML",
}
