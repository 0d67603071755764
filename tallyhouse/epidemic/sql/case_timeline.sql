SELECT location, date, total_cases, new_cases, total_deaths, population FROM cases ORDER BY location, date
