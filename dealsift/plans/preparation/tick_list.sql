-- The tick boxes in order, with their tracker column and the label of their group.
SELECT *
FROM (VALUES
    (1, 'Private 5G', 'private_5g', 'Technology'),
    (2, 'Private LTE', 'private_lte', 'Technology'),
    (3, 'CBRS', 'cbrs', 'Technology'),
    (4, 'MulteFire', 'multefire', 'Technology'),
    (5, 'Network Slicing', 'network_slicing', 'Technology'),
    (6, 'Fixed Wireless Access (FWA)', 'fwa', 'Technology'),
    (7, 'IoT', 'iot', 'Use cases'),
    (8, 'Enterprise workforce', 'enterprise_workforce', 'Use cases'),
    (9, 'Edge computing', 'edge_computing', 'Additional technologies'),
    (10, 'Slice', 'slice_tech', 'Additional technologies'),
    (11, 'AI', 'ai', 'Additional technologies'),
    (12, 'Other', 'other_tech', 'Additional technologies')
) AS listed(tick_no, heading, field, label)
