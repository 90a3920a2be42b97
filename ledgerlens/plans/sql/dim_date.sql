SELECT DateKey, CAST(year(DateKey) AS INTEGER) AS Year, CAST(month(DateKey) AS INTEGER) AS Month,
       strftime(DateKey, '%B') AS MonthName, CAST(day(DateKey) AS INTEGER) AS Day,
       CAST(isodow(DateKey) - 1 AS INTEGER) AS DayOfWeek, strftime(DateKey, '%A') AS DayName,
       CAST(quarter(DateKey) AS INTEGER) AS Quarter, isodow(DateKey) IN (6, 7) AS IsWeekend,
       strftime(DateKey, '%Y-%m') AS AnneeMois
FROM calendar
