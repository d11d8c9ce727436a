-- The group and family of each known leaf type. Any other leaf is 'Other' on both levels.
SELECT unnest(leaves) AS content_type_3, content_group, content_family
FROM (
    VALUES
        (['Buying Guide', 'Review', 'Single', 'Subjective', 'Temporary Template'],
            'Core Review', 'Review'),
        (['Collective', 'How To', 'Listicle', 'Staff Pick'], 'Non-Core Review', 'Review'),
        (['Home', 'Search', 'Leaderboard', 'Section', '404', 'All'],
            'Site Navigation', 'Site Navigation'),
        (['Blog'], 'Blog', 'Blog'),
        (['List'], 'List', 'List'),
        (['Special Event'], 'Deals Page', 'Deals Page')
) levels (leaves, content_group, content_family)
