-- The labels in order, with the tracker column of each typed one.
SELECT *
FROM (VALUES
    (1, 'Organization', 'organization'),
    (2, 'Type', 'org_type'),
    (3, 'Activity', 'activity'),
    (4, 'Industry', 'industry'),
    (5, 'Country', 'country'),
    (6, 'Region', 'world_region'),
    (7, 'Telecoms operator', 'telecoms_operator'),
    (8, 'Alternative service provider', 'alt_service_provider'),
    (9, 'Vendor', 'vendor'),
    (10, 'Other partners', 'other_partners'),
    (11, 'Other partner type', 'other_partner_type'),
    (12, 'Technology', NULL),
    (13, 'Use cases', NULL),
    (14, 'Additional technologies', NULL),
    (15, 'Main network type', 'main_network_type'),
    (16, 'Deal structure', 'deal_structure'),
    (17, 'Value (US$m)', 'value_usd_m'),
    (18, 'Date', 'deal_date')
) AS listed(label_no, label, field)
