WITH sizes AS (
    SELECT count(*) AS everyone, [
        count(*) FILTER (number_use_cases = 1), count(*) FILTER (number_use_cases > 1),
        count(*) FILTER (total_sessions >= 5), count(*) FILTER (total_sessions <= 3),
        count(*) FILTER (use_cases = ['pharma_device']), count(*) FILTER (use_cases = ['publications_ed_tools']),
        count(*) FILTER (use_cases = ['professional_social_media']), count(*) FILTER (use_cases = ['other'])] AS members
    FROM use_case_mix
)
SELECT unnest(['single_use_case', 'multi_use_case', 'at_least_5_sessions', 'at_most_3_sessions', 'only_pharma_device',
        'only_publications_ed_tools', 'only_professional_social_media', 'only_other']) AS segment,
    unnest(members) AS visitors, unnest(members) / nullif(everyone, 0) AS share
FROM sizes
